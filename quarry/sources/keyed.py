"""Readers for keyed and wide-column tables written by :mod:`quarry.sinks.keyed`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_keyed(spark: SparkSession, path: str, key_col: str | None = None, key=None) -> DataFrame:
    """A keyed table, whole or for one key; the key filter is pushed to the Parquet scan."""
    df = spark.read.parquet(path)
    if key_col is not None and key is not None:
        df = df.where(F.col(key_col) == F.lit(key))
    return df


def cells_to_rows(cells: DataFrame, row_key_col: str, mapping: dict[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """Cells back to typed rows.

    ``mapping`` maps ``(family, qualifier)`` to ``(column, SQL type)``; the row key becomes
    ``row_key_col``. Cells of other families or qualifiers are ignored, and a row key with no
    mapped cell gives no row.
    """
    wanted = F.lit(False)
    for fam, qual in mapping:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    picked = cells.where(wanted)
    cols = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for (fam, qual), (name, _) in mapping.items()
    ]
    rows = picked.groupBy(F.col("row_key").alias(row_key_col)).agg(*cols)
    return rows.select(row_key_col, *[F.col(name).cast(typ).alias(name) for name, typ in mapping.values()])


def scan_wide_column(
    spark: SparkSession, path: str, row_key_col: str, mapping: dict[tuple[str, str], tuple[str, str]]
) -> DataFrame:
    """Read a cell table and turn it into rows through a column mapping."""
    return cells_to_rows(spark.read.parquet(path), row_key_col, mapping)
