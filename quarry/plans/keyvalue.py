"""Key/value store jobs, runnable over a folder holding ``kv_base.parquet`` and
``kv_incoming.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import value_history
from quarry.plans.common import read_table
from quarry.session import new_output_dir
from quarry.sinks.keyed import sink_upsert

KV_TABLE_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n, CAST(coalesce(SUM(value), 0) AS BIGINT) AS total,
       min(key) AS first_key, arg_min(value, key) AS first_value
FROM kv_base
"""

KV_UPSERT_SQL = """
WITH acc AS (SELECT key, value, seq FROM kv_incoming WHERE key IS NOT NULL),
win AS (
  SELECT key, value FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC, value DESC NULLS LAST) AS r FROM acc
  ) WHERE r = 1
)
SELECT key, value FROM win
UNION ALL
SELECT b.key, b.value FROM kv_base b WHERE b.key NOT IN (SELECT key FROM acc)
"""


def run_kv_upsert(
    spark: SparkSession, base: DataFrame, incoming: DataFrame, out_dir: str,
    buckets: int | None = None, table: str | None = None,
) -> DataFrame:
    """Merge incoming ``(key, value, seq)`` writes into a ``(key, value)`` table written to a
    new location; NULL-key writes go to ``out_dir``_rejected. Returns the table read back.

    With ``buckets`` and ``table`` the store is kept as a bucketed catalog table, so the next
    merge joins it without shuffling it.
    """
    return sink_upsert(
        base.select("key", "value"), incoming.select("key", "value", "seq"), ["key"], "seq", ["value"], out_dir,
        buckets=buckets, table=table,
    )


def kv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new keys and replace existing ones by their latest write."""
    base = read_table(spark, data_dir, "kv_base")
    incoming = read_table(spark, data_dir, "kv_incoming")
    return run_kv_upsert(spark, base, incoming, new_output_dir(spark, "kv_upsert"))


def run_keyed_store_history(spark: SparkSession, base: DataFrame, incoming: DataFrame, out_dir: str) -> DataFrame:
    """Write the history to ``out_dir/versions`` and the writes without a key to ``out_dir/rejected``; return the versions read back."""
    incoming.where("key IS NULL").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    value_history(base, incoming).write.mode("errorifexists").parquet(f"{out_dir}/versions")
    return spark.read.parquet(f"{out_dir}/versions")


def keyed_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each key has held, and from which write to which."""
    base, incoming = read_table(spark, data_dir, "kv_base"), read_table(spark, data_dir, "kv_incoming")
    return run_keyed_store_history(spark, base, incoming, new_output_dir(spark, "keyed_store_history"))


def table_summary(table: DataFrame) -> DataFrame:
    """``(n, total, first_key, first_value)`` of a keyed table in one pass."""
    return table.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"),
        F.min("key").alias("first_key"),
        F.min_by("value", "key").alias("first_value"),
    )


def kv_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, value total and first row by key of ``kv_base``."""
    return table_summary(read_table(spark, data_dir, "kv_base"))
