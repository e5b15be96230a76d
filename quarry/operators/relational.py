"""General DataFrame operators: projections, filters, sorts, numbering, unions and global
aggregates.

Nothing here collects rows to the driver. Global positions are assigned without a
single-partition window: rows are range-partitioned and sorted, the sorted table is written
once to the checkpoint folder (so its partitions stay fixed), and each partition's offset comes
from a table of per-partition row counts, which has one row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition a DataFrame whose scan yields fewer partitions than there are
    cores, so per-row work (tokenizing, parsing) uses them all.

    A large input already has more partitions than cores and passes through unshuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def project_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns; duplicate rows stay."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive, no trimming)."""
    return df.where(F.col(col) == F.lit(value))


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is not the empty string; whitespace-only values stay."""
    return df.where(F.col(col) != "")


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose column holds the needle as a literal, case-sensitive substring."""
    if needle is None or needle == "":
        raise ValueError("the search string must not be empty")
    return df.where(F.col(col).contains(F.lit(needle)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(named: dict[str, DataFrame], tag: str = "database_name") -> DataFrame:
    """Union inputs, labelling each row with the name of its input."""
    return union_all(*(df.withColumn(tag, F.lit(name)) for name, df in named.items()))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending order (range-partitioned sort); NULL first, strings by code point."""
    return df.orderBy(*keys)


def sort_within_shards(df: DataFrame, n: int, key: str) -> DataFrame:
    """``n`` hash shards, each key in exactly one, each shard sorted by key."""
    return df.repartition(n, key).sortWithinPartitions(key)


def first_row(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """The first row under an explicit order."""
    return df.orderBy(*order_by).limit(1)


def global_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def global_sum(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """Sum of one column as a one-row table; 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias(name))


def count_by_predicate(df: DataFrame, predicate: Column) -> DataFrame:
    """``(inside, outside)``: rows passing and failing a predicate, in one pass. A NULL
    predicate counts as failing."""
    passed = F.coalesce(predicate, F.lit(False))
    return df.agg(F.count_if(passed).alias("inside"), F.count_if(~passed).alias("outside"))


def estimate_ratio(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """``(hits, n, estimate)``: scale × share of rows passing; NULL estimate for no rows."""
    passed = F.coalesce(predicate, F.lit(False))
    counted = df.agg(F.count_if(passed).alias("hits"), F.count(F.lit(1)).alias("n"))
    estimate = F.when(F.col("n") > 0, F.lit(float(scale)) * F.col("hits") / F.col("n"))
    return counted.select("hits", "n", estimate.cast("double").alias("estimate"))


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a gapless rank from 1.

    ``orderBy().limit(n)`` keeps n rows per task and merges them; the rank window then runs over
    those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a gapless 1-based position under a global order, without a single-partition window.

    The sorted rows are checkpointed, which writes them to the checkpoint folder and cuts the
    lineage, so partition boundaries and row order stay fixed for both passes below. The offset
    table has one row per partition, a bound that does not grow with the data, so broadcasting
    it is safe.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_partition = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # monotonically_increasing_id is (partition index << 33) + row number within the partition
    row_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + row_in_partition + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
