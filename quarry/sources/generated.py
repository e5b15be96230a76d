"""Generated sources: integer ranges, small literal tables, and sequence files of number pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_range(spark: SparkSession, start: int, end: int, slices: int | None = None) -> DataFrame:
    """Distributed integers ``start .. end-1`` as column ``id``."""
    return spark.range(start, end, 1, slices)


def source_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal table."""
    return spark.createDataFrame(rows, schema)


def write_pairs_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write two integer columns as an uncompressed Hadoop SequenceFile.

    Each number is a ``BytesWritable`` of its eight bytes, highest first, as Java's ``DataInput.readLong`` takes them.
    """
    pairs = df.select(*(F.unhex(F.lpad(F.hex(F.col(c).cast("bigint")), 16, "0")) for c in (key, value)))
    pairs.rdd.map(tuple).saveAsSequenceFile(path)


def read_pairs_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a SequenceFile written by :func:`write_pairs_sequence_file` as two BIGINT columns."""
    eight_bytes = "org.apache.hadoop.io.BytesWritable"
    pairs = spark.createDataFrame(spark.sparkContext.sequenceFile(path, eight_bytes, eight_bytes), f"{key} BINARY, {value} BINARY")
    return pairs.select(*(F.conv(F.hex(c), 16, -10).cast("bigint").alias(c) for c in (key, value)))
