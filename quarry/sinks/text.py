"""Text sinks: ``key<TAB>value`` lines and ``(key,value)`` lines, and their readers.

Writers fail when the target exists, as a batch job that must not clobber earlier output
should. Numbers are written with Spark's string form of their type; a DOUBLE written this way
reads back to the same DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def sink_text_tsv(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines, the MapReduce text layout."""
    df.select(F.concat_ws("\t", _text(key), _text(value)).alias("value")).write.mode(mode).text(path)


def sink_text_tuple(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``(key,value)`` lines, the layout of a saved pair collection."""
    line = F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_text_tsv(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``key<TAB>value`` lines back; the value is the text after the last tab."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", r"(?s)\A(.*)\t([^\t]*)\z", 1).alias(key),
        F.regexp_extract("value", r"(?s)\A(.*)\t([^\t]*)\z", 2).alias(value),
        F.col("_metadata.file_name").alias("_file"),
    )


def read_text_tuple(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``(key,value)`` lines back; the value is the text after the last comma."""
    pattern = r"(?s)\A\((.*),([^,]*)\)\z"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).alias(value),
    )
