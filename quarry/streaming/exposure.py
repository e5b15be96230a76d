"""Streaming exposure index: keep the email and password indexes current as leaked-account
files arrive.

Arriving files have a header each (the first line is dropped, whatever it holds) and the same
quoting rules as in the batch indexer; large files are split over several tasks. Datasets are named by file stem. Two queries run at the same
time, one per index, each appending Parquet with its own checkpoint. The Parquet file sink
commits files through its own log, so readers see each file's rows once, and a restart picks up
only files that no committed batch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.accounts import ACCOUNT_SCHEMA_DDL, INDEX_FIELDS, dataset_name
from quarry.sources.delimited import csv_records
from quarry.streaming.wordcount import MAX_FILE_AGE


def stream_account_records(
    spark: SparkSession, in_dir: str, max_files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """Streaming account records of CSV files arriving under ``in_dir`` (a folder or a glob such
    as ``leaks/*``): the nine fields, ``path`` relative to ``root`` and ``database_name`` by file
    stem."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = csv_records(reader.text(in_dir), root or in_dir, ACCOUNT_SCHEMA_DDL)
    return records.withColumn("database_name", dataset_name(F.col("path"), "stem"))


def start_exposure_index_streams(
    records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, trigger_seconds: float = 1.0
) -> list[StreamingQuery]:
    """Start one appending query per index (``out_dir/emails``, ``out_dir/passwords``), each
    with its own checkpoint, both before any waiting."""
    queries = []
    for field, folder in INDEX_FIELDS.items():
        writer = (
            records.select(F.col(field), "database_name")
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{out_dir}/{folder}")
            .option("checkpointLocation", f"{checkpoint_dir}/{folder}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        queries.append(writer.start())
    return queries


def read_stream_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both streamed indexes as ``(field, value, database_name)``."""
    parts = [
        spark.read.parquet(f"{out_dir}/{folder}").select(
            F.lit(field).alias("field"), F.col(field).alias("value"), "database_name"
        )
        for field, folder in INDEX_FIELDS.items()
    ]
    return parts[0].unionByName(parts[1])
