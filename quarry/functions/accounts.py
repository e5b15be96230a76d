"""Column expressions for leaked-account CSV lines and dataset names.

An account record is one CSV line with double-quote quoting (a doubled quote inside a quoted
field is a literal quote) and nine fields by position. Empty or absent fields are NULL, values
are kept as written. Parsing uses Spark's own CSV parser through ``from_csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of an account record, by position.
ACCOUNT_FIELDS = [
    "name",
    "email",
    "phone",
    "password",
    "card_number",
    "address",
    "city",
    "postal_code",
    "country",
]
ACCOUNT_SCHEMA_DDL = ", ".join(f"{name} STRING" for name in ACCOUNT_FIELDS)
HEADER_LINE = ",".join(ACCOUNT_FIELDS)

# Reader options: double-quote quoting with "" as an escaped quote, no trimming, empty is NULL.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# The fields an exposure index keeps, with the name of the index folder of each.
INDEX_FIELDS = {"email": "emails", "password": "passwords"}


def parse_account(line: Column) -> Column:
    """struct<name, email, ..., country> of a CSV account line."""
    return F.from_csv(line, ACCOUNT_SCHEMA_DDL, CSV_OPTIONS)


def csv_field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside quoted fields, plus one. A quote opens only at
    the start of a field."""
    unquoted = F.regexp_replace(line, r'(^|,)"(?:[^"]|"")*"', "$1")
    return F.size(F.split(unquoted, ",", -1))


def file_name(path: Column) -> Column:
    """The last part of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def dataset_from_file_stem(path: Column) -> Column:
    """File name without its last extension: 'a.b.csv' gives 'a.b'."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def dataset_from_file_prefix(path: Column) -> Column:
    """File name up to its first dot: 'a.b.csv' gives 'a'."""
    return F.substring_index(file_name(path), ".", 1)


def dataset_from_directory(path: Column) -> Column:
    """Name of the file's parent folder: 'leaks/my site/x.csv' gives 'my site'."""
    return F.element_at(F.split(path, "/", -1), -2)


DATASET_NAMING = {
    "stem": dataset_from_file_stem,
    "prefix": dataset_from_file_prefix,
    "directory": dataset_from_directory,
}


def dataset_name(path: Column, naming: str) -> Column:
    """Dataset name of a file under one of the three naming rules: stem, prefix, directory."""
    try:
        return DATASET_NAMING[naming](path)
    except KeyError:
        raise ValueError(f"unknown dataset naming {naming!r}; expected one of {sorted(DATASET_NAMING)}") from None


def email_problem(email: Column) -> Column:
    """'empty_email', 'bad_email' or NULL for an email field, spaces around ignored."""
    trimmed = F.trim(F.coalesce(email, F.lit("")))
    return (
        F.when(trimmed == "", F.lit("empty_email"))
        .when(~trimmed.rlike(r"^[^@]+@[^@]+$"), F.lit("bad_email"))
    )
