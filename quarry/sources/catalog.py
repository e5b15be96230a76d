"""Catalog tables defined over delimited files at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.shop import DECIMAL_NUMBER, EVENT_TIME_CORE, SHOP_FIELDS

# The nine fields of a shop file with the default names of a headerless CSV.
DEFAULT_NAMES_DDL = ", ".join(f"_c{i} STRING" for i in range(len(SHOP_FIELDS)))


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"{k} {_quote(v)}" for k, v in options.items())


def register_delimited_table(
    spark: SparkSession, name: str, location: str, columns_ddl: str, options: dict[str, str],
    partitioned_by: list[str] | None = None,
) -> DataFrame:
    """Define (or redefine) a catalog table over delimited text files at ``location``.

    Partitioned tables have their partition folders discovered after definition; a new
    partitioned table reads no rows until that is done.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partition_sql = f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING csv OPTIONS ({_options_sql(options)}) "
        f"{partition_sql} LOCATION {_quote(location)}"
    )
    if partitioned_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_shop_events_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Typed nine-column view ``name`` over comma-separated shop files at any depth under
    ``location``, one row per non-empty line, split on every comma.

    The catalog keeps both the view and the table of raw lines below it, ``<name>_lines``, so every session reads them by name.
    Absent or empty fields are NULL; extra fields are ignored; event times with a space or 'T' and an
    optional ' UTC' are read as UTC; prices that are not numbers are NULL. These are the library's own
    rules: a typed file table would also take texts such as '12d' for numbers.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}_lines")
    spark.sql(f"CREATE TABLE {name}_lines (value STRING) USING text OPTIONS (recursiveFileLookup 'true') LOCATION {_quote(location)}")
    typed = {
        "event_time": f"try_cast(concat(regexp_extract(get(parts, 0), r'{EVENT_TIME_CORE}', 1), 'Z') AS TIMESTAMP)",
        "price": f"try_cast(regexp_extract(get(parts, 6), r'^\\s*({DECIMAL_NUMBER.strip('^$')})\\s*$', 1) AS DOUBLE)",
    }
    columns = ", ".join(f"{typed.get(field, f"nullif(get(parts, {i}), '')")} AS {field}" for i, field in enumerate(SHOP_FIELDS))
    lines = f"SELECT split(value, ',', -1) AS parts FROM {name}_lines WHERE value <> ''"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM ({lines})")
    return spark.table(name)


def register_default_names_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Nine STRING columns ``_c0.._c8`` over headerless CSV files at any depth under
    ``location``, with standard quoting."""
    options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "recursiveFileLookup": "true",
        "header": "false",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return register_delimited_table(spark, name, location, DEFAULT_NAMES_DDL, options)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.read.table(name)
