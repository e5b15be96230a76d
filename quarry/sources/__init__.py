"""Readers: text files as lines or whole files, delimited and CSV files, catalog tables over
delimited files, keyed and wide-column tables, generated ranges and SequenceFiles."""
