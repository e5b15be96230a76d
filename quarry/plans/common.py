"""Shared pieces of the runnable jobs: reading input tables and keeping derived tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.session import new_output_dir, work_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(spark: SparkSession, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written to a new folder and read back, for a job that reads it more than once.

    With ``by`` the rows lie in one folder per value of that column, so a reader of one value opens only its files.
    """
    path = new_output_dir(spark, name)
    df.write.partitionBy(*([by] if by else [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def derived_dir(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """Stable folder for what a job derives from a table of an input folder, under the shared work
    root.

    The folder name carries a digest of the table's files, their sizes and times. A job can reuse
    what an earlier one finished, and a table that was replaced or extended gets a new folder. The files are
    only listed: without its column ``content`` the binary source opens none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{table}.parquet")
    state = files.select("path", "length", "modificationTime").agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {table} {state[0]} {state[1]}".encode()).hexdigest()[:16]
    return f"{work_root(spark)}/derived/{digest}/{name}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(path + "/_SUCCESS").schema
    except AnalysisException:
        return False
    return True
