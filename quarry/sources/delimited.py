"""Readers for delimited text: positional fields without quoting, CSV with a header in flat or
per-dataset folders, and Parquet with a given schema."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.accounts import ACCOUNT_SCHEMA_DDL, CSV_OPTIONS, dataset_name
from quarry.sources.files import source_path


def scan_delimited(spark: SparkSession, path: str, names: list[str], sep: str = ",", recursive: bool = True) -> DataFrame:
    """Headerless lines split on every ``sep`` with no quoting, fields taken by position.

    An empty field stays ``''``; an absent one is NULL. Extra fields are ignored.
    """
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every file from ``(path, first_split, value)`` rows in reading order."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        first_split = batch.column(1)
        file = pc.if_else(first_split, batch.column(0), pa.scalar(None, batch.column(0).type))
        before = pa.concat_arrays([pa.array([last], file.type), file.slice(0, len(file) - 1)])
        opens_file = pc.and_(first_split, pc.fill_null(pc.not_equal(file, before), True))
        last = file[-1].as_py()
        yield batch.filter(pc.invert(opens_file))


def csv_records(lines: DataFrame, root: str, schema: str) -> DataFrame:
    """Records of CSV files read with the text source, batch or stream: the fields of ``schema`` by position, plus
    ``path`` relative to ``root``.

    The first line of each file is its header, whatever it holds. (Spark's CSV reader takes the first
    line that isn't blank, and so loses a record of a file that starts with an empty line.) Any other blank line
    is a record without values, as in the index of numbered lines. Large files are split over tasks.
    """
    rows = lines.select(source_path(root).alias("path"), (F.col("_metadata.file_block_start") == 0).alias("first_split"), "value")
    rows = rows.mapInArrow(without_first_lines, "path string, first_split boolean, value string")
    return rows.select(F.inline(F.array(F.from_csv("value", schema, CSV_OPTIONS))), "path")


def scan_csv(spark: SparkSession, folder: str, schema: str, pattern: str = "*.csv") -> DataFrame:
    """``folder/<pattern>`` CSV files with a header line each, fields by position under a fixed
    schema, plus ``path`` relative to ``folder``.

    Standard double-quote quoting; empty fields are NULL.
    """
    return csv_records(spark.read.text(f"{folder.rstrip('/')}/{pattern}"), folder, schema)


def scan_csv_nested(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """``root/<dataset>/<file>.csv``: one folder per dataset, several CSV files in each."""
    return scan_csv(spark, root, schema, "*/*.csv")


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet read with a schema supplied by the caller (columns not in the files are NULL)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_account_files(spark: SparkSession, root: str, pattern: str = "*/*.csv", naming: str = "stem") -> DataFrame:
    """Leaked-account records of the CSV files under ``root`` (``<dataset>/<file>.csv`` by
    default): the nine fields, ``path`` and ``database_name``.

    Large files are split over several tasks, so this path scales with the data, not with the size of
    one file.
    """
    records = scan_csv(spark, root, ACCOUNT_SCHEMA_DDL, pattern)
    return records.withColumn("database_name", dataset_name(F.col("path"), naming))
