"""Alerts for people whose email or password leaks after they asked about it.

Leaked-account lines arrive as a stream, in the order of landing and with those of one landing time together. Each value that
somebody asked about has a state: whether it has leaked. Its first leak decides for all requests at once. Who asked before gets an
alert, who asked later was told already. So a value is looked at once, and neither the sizes of batches nor restarts change what
is written. The checkpoint keeps the states, and the file sink's log makes each alert count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.accounts import INDEX_FIELDS
from quarry.operators.leaks import leaked_records
from quarry.session import session_setting, work_root
from quarry.streaming.wordcount import MAX_FILE_AGE

LANDED_LINES = "path string, line_no bigint, line string, landed_at timestamp"
LEAK = "field string, value string, landed bigint, database_name string"  # landed: microseconds since 1970, UTC


def stream_landed_lines(spark: SparkSession, in_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of the Parquet files that arrive in ``in_dir``, one for each landing time, taken by modification time."""
    reader = spark.readStream.schema(LANDED_LINES).option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(in_dir)


def earliest_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first leak of each value within a batch, so that a value in very many records is few rows.

    Where equal values follow one another, also across batches, each value is one row: the last one is held back until another follows.
    """
    held = None
    for batch in batches:
        if len(batch):
            last = batch.iloc[-1]
            found = pd.concat([held, batch]).sort_values(["landed", "database_name"]).drop_duplicates(["field", "value"])
            is_last = (found["field"] == last["field"]) & (found["value"] == last["value"])
            held = found[is_last]
            yield found[~is_last]
    if held is not None:
        yield held


def first_leak(leaks: DataFrame) -> DataFrame:
    """The first leak of each value, in the batch that brings it; nothing ever after.

    In the partitions of ``leaks`` equal values follow one another, as a merge join returns them. So a batch has one row for each
    value when Spark compares it with the values of earlier batches.
    """
    return leaks.mapInPandas(earliest_of_each, LEAK).dropDuplicates(["field", "value"])


def requests_by_value(requests: DataFrame) -> DataFrame:
    """The requests that can be answered, saved once in the partitions and the order in which a stream joins them.

    So a batch sends none of them between machines or through the driver, however many there are.
    """
    spark = requests.sparkSession
    work_root(spark)  # names the checkpoint folder
    asked = requests.where(F.col("field").isin(*INDEX_FIELDS) & F.col("value").isNotNull()).select("check_id", "field", "value", "asked_at")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # an adaptive plan does not tell later joins how its rows are partitioned
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        return asked.repartition(n_partitions, "field", "value").sortWithinPartitions("field", "value").checkpoint()


def exposure_alerts(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Streaming ``(check_id, exposed_at, database_name)`` from streaming lines and a table of requests.

    A request ``(check_id, field, value, asked_at)`` is answered if it names the field ``email`` or ``password`` and has a value, which is
    compared as written.
    """
    asked = requests_by_value(requests).hint("merge")
    values = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in INDEX_FIELDS))
    leaks = leaked_records(lines).select(F.inline(values), F.unix_micros("landed_at").alias("landed"), "database_name")
    leaks = leaks.where("value IS NOT NULL").mapInPandas(earliest_of_each, LEAK).join(asked, ["field", "value"], "left_semi")
    alerts = first_leak(leaks).join(asked, ["field", "value"]).select("check_id", "asked_at", F.timestamp_micros("landed").alias("exposed_at"), "database_name")
    return alerts.where("asked_at < exposed_at").drop("asked_at")


def start_exposure_alerts(
    lines: DataFrame, requests: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, trigger_seconds: float = 1.0
) -> StreamingQuery:
    """Append the alerts to the Parquet folder ``out_dir`` as they arise.

    A new stream keeps its states in one partition a core. Each batch runs a task for every partition, which reports on all of them
    to the driver, so more of them would cost more than the few values of a batch. A restarted stream keeps the partitions it has.

    Spark refuses checkpoints from when Python kept the states. Such a stream starts anew, with a new checkpoint and a new ``out_dir``.
    """
    spark = lines.sparkSession
    with session_setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        writer = exposure_alerts(lines, requests).writeStream.format("parquet").outputMode("append")
        writer = writer.option("path", out_dir).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()
