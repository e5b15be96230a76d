"""Writers: text layouts, CSV, Parquet, managed tables, keyed upserts and wide-column cells."""
