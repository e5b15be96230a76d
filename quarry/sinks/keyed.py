"""Keyed and wide-column tables kept as Parquet.

A keyed table holds one row per key. An upsert reduces the incoming writes to one winner per
key first (a partial aggregate, so a hot key costs one row per task in the shuffle), then
joins the winners with the base table on the key. The merged table always goes to a new
location: Spark cannot safely overwrite a path it is reading.

A wide-column table is stored long, one row per cell ``(row_key, family, qualifier, value)``;
the last write to a cell wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def _any_null(keys: list[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def latest_per_key(incoming: DataFrame, keys: list[str], seq: str, values: list[str]) -> DataFrame:
    """One row per key: the write with the largest ``seq``; among equal ``seq`` the larger
    value wins and NULL loses to any value."""
    order = F.struct(F.col(seq), *[F.col(v) for v in values])
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), order)
    reduced = incoming.groupBy(*keys).agg(winner.alias("_w"))
    return reduced.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def upsert(
    base: DataFrame, incoming: DataFrame, keys: list[str], seq: str, values: list[str]
) -> tuple[DataFrame, DataFrame]:
    """``(merged, rejected)``: base rows replaced by their latest incoming write, new keys
    inserted, and incoming rows with a NULL key rejected.

    Counts and other values are replaced, never added. Applying the same writes twice gives the
    same table.
    """
    rejected = incoming.where(_any_null(keys))
    winners = latest_per_key(incoming.where(~_any_null(keys)), keys, seq, values)
    w = winners.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_hit"))
    joined = base.select(*keys, *values).join(w, keys, "full_outer")
    merged = joined.select(
        *keys,
        *[F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
    )
    return merged, rejected


def sink_upsert(
    base: DataFrame, incoming: DataFrame, keys: list[str], seq: str, values: list[str], path: str,
    buckets: int | None = None, table: str | None = None,
) -> DataFrame:
    """Write the upserted table to ``path`` and the rejected rows to ``path``_rejected; return
    the table read back.

    With ``buckets`` the table is saved as catalog table ``table`` at ``path``, bucketed and
    sorted by the keys. A later upsert that reads it as its base joins without shuffling the
    base: only the incoming winners are hashed into the same buckets. Spark keeps the bucketed
    layout only when ``buckets`` is at least ``spark.sql.shuffle.partitions``.
    """
    merged, rejected = upsert(base, incoming, keys, seq, values)
    spark = base.sparkSession
    rejected.write.mode("errorifexists").parquet(path + "_rejected")
    if buckets:
        if not table:
            raise ValueError("a bucketed store needs a table name")
        (
            merged.write.mode("errorifexists")
            .format("parquet")
            .option("path", path)
            .bucketBy(buckets, *keys)
            .sortBy(*keys)
            .saveAsTable(table)
        )
        return spark.table(table)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_set(base: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """A table whose columns all form the key: the distinct non-NULL rows of base and incoming."""
    rows = incoming.select(*keys) if base is None else base.select(*keys).unionByName(incoming.select(*keys))
    return rows.where(~_any_null(keys)).distinct()


def sink_upsert_set(base: DataFrame | None, incoming: DataFrame, keys: list[str], path: str, n_files: int | None = None) -> DataFrame:
    """Write :func:`upsert_set` range-partitioned and sorted by key inside each file, so key
    lookups skip files and row groups by their statistics; return it read back."""
    rows = upsert_set(base, incoming, keys)
    if n_files:
        rows = rows.repartitionByRange(n_files, *keys)
    else:
        rows = rows.repartitionByRange(*keys)
    rows.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return incoming.sparkSession.read.parquet(path)


def to_cells(df: DataFrame, row_key: str, mapping: dict[str, tuple[str, str]], seq: str | None = None) -> DataFrame:
    """Rows to cells ``(row_key, family, qualifier, value, seq)``.

    ``mapping`` names, for each column, its ``(family, qualifier)``; values become text. ``seq``
    is the write order, any orderable column (a later write is larger). NULL values write no
    cell.
    """
    structs = [
        F.struct(
            F.col(row_key).cast("string").alias("row_key"),
            F.lit(fam).alias("family"),
            F.lit(qual).alias("qualifier"),
            F.col(c).cast("string").alias("value"),
            (F.col(seq) if seq else F.lit(0).cast("long")).alias("seq"),
        )
        for c, (fam, qual) in mapping.items()
    ]
    cells = df.select(F.inline(F.array(*structs)))
    return cells.where(F.col("row_key").isNotNull() & F.col("value").isNotNull())


def last_write_per_cell(cells: DataFrame) -> DataFrame:
    """One value per cell: the write with the largest ``seq``, ties broken by the larger value."""
    reduced = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.col("value"), F.struct("seq", "value")).alias("value")
    )
    return reduced.select(*CELL_COLUMNS)


def sink_wide_column(
    df: DataFrame, row_key: str, mapping: dict[str, tuple[str, str]], path: str, seq: str | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Write rows as cells to ``path``, the last write per cell winning over ``existing`` cells
    and over earlier writes in ``df``; return the cells read back."""
    cells = to_cells(df, row_key, mapping, seq)
    if existing is not None:
        older = F.lit(None).cast(cells.schema["seq"].dataType)
        cells = existing.select(*CELL_COLUMNS, older.alias("seq")).unionByName(cells)
    last_write_per_cell(cells).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
