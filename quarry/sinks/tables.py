"""CSV, Parquet and catalog-table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV writer options that keep values exactly: no trimming on either side.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def compact(df: DataFrame, n_files: int, sort_by: list[str] | None = None) -> DataFrame:
    """At most ``n_files`` output files.

    With sort keys the rows are range-partitioned and sorted inside each file, so readers that
    filter on the key skip whole files and row groups by their min/max statistics. Without keys
    a round-robin repartition keeps the upstream work parallel (``coalesce`` would pull the
    whole upstream plan into ``n_files`` tasks).
    """
    if sort_by:
        return df.repartitionByRange(n_files, *sort_by).sortWithinPartitions(*sort_by)
    return df.repartition(n_files)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV that keeps leading and trailing spaces; NULL is written as an empty field."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet, replacing earlier output."""
    df.write.mode(mode).parquet(path)


def sink_compacted(
    df: DataFrame, path: str, n_files: int, fmt: str = "parquet", sort_by: list[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write in at most ``n_files`` files (see :func:`compact`)."""
    writer = compact(df, n_files, sort_by).write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def sink_table(df: DataFrame, name: str) -> None:
    """Managed Parquet table in the session catalog, replacing an earlier one of that name."""
    df.write.format("parquet").mode("overwrite").saveAsTable(name)
