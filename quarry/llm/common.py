"""Helpers shared by the text operators: input tables, tables written once and joins of checked size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir

# Rows of a few fixed-width columns that one broadcast may hold: tens of MB at most.
BROADCAST_ROWS = 1_000_000
HOT_ROWS = 500  # rows of one key that are too many to bring together without need


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the written table.

    Later steps read the table instead of repeating the work, and a lost executor costs only the
    tasks that it was running.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Delete what :func:`stored` wrote for ``table``, once nothing will read it again."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_counted(large: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a table of narrow rows, counted first: broadcast when it holds at most
    ``BROADCAST_ROWS`` rows, shuffled otherwise. ``keys`` should be a stored table."""
    if keys.count() <= BROADCAST_ROWS:
        return large.join(F.broadcast(keys), on, how)
    return large.join(keys, on, how)


def join_hot(rows: DataFrame, groups: DataFrame, on: list[str], size_col: str) -> DataFrame:
    """Left join of ``rows`` with one row per key of ``groups``, in which ``size_col`` is the number of rows with that key.

    A key of many rows would bring them all to one task. The keys of at least ``HOT_ROWS`` rows are therefore broadcast,
    and only the others are shuffled. At most one key in ``HOT_ROWS`` rows is hot; where even those are too many to
    broadcast, the bar is raised. ``groups`` should be stored, and ``rows`` cheap to read twice. ``size_col`` is not returned.
    """
    n_hot, bar = BROADCAST_ROWS + 1, HOT_ROWS
    while n_hot > BROADCAST_ROWS:
        hot = groups.filter(F.col(size_col) >= bar).drop(size_col)
        n_hot, bar = hot.count(), bar * 10
    if not n_hot:
        return rows.join(groups.drop(size_col), on, "left")
    hot = F.broadcast(hot)
    cold = rows.join(hot.select(on), on, "left_anti").join(groups.filter(F.col(size_col) < bar // 10).drop(size_col), on, "left")
    return rows.join(hot, on, "inner").unionByName(cold)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text falls into ``fold`` of ``folds``.
    A row without an id is kept from training too."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def training_sample(labelled: DataFrame, rows: int, encode: Callable, schema: str) -> DataFrame:
    """At most ``rows`` rows of ``(label, text)``, one for each different pair: those of least text hash, in its order, so the
    sample is the same on every run.

    Tasks turn the texts into features by ``encode``, a function for ``mapInArrow`` that gets ``(hash, label, text)`` and returns
    ``schema``, which starts with hash and label. So only features meet in one place, however long the texts are.
    """
    hashed = labelled.select(F.xxhash64("text").alias("hash"), "label", "text")
    least = hashed.select("hash", "label").distinct().orderBy("hash", "label").limit(rows)
    # copies are left out by their hashes first, so no text is moved that the sample does not hold
    chosen = hashed.join(F.broadcast(least), ["hash", "label"]).dropDuplicates(["hash", "label"]).select("hash", "label", "text")
    return chosen.mapInArrow(encode, schema).orderBy("hash", "label")
