"""All values that the keys of a keyed store have held.

Writes of one key may be very many, so they are cut into stretches of ``seq``, which are worked out apart. What one stretch has
to know of the others is one row each: its last value, where its first version begins and how many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WRITES_AT_ONCE = 10_000


def value_history(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """``(key, version, value, from_seq, to_seq)`` of a ``(key, value)`` store and its ``(key, value, seq)`` writes.

    A key starts with its value in ``base``, whose ``from_seq`` is NULL, and each write that changes the value begins a version.
    The last one has no ``to_seq``. Of writes with equal key and ``seq`` the larger value counts, and NULL loses to any.
    Writes without a key are left out.
    """
    writes = incoming.where("key IS NOT NULL").groupBy("key", "seq").agg(F.max("value").alias("value"))
    rows = base.where("key IS NOT NULL").groupBy("key").agg(F.max("value").alias("value")).select("key", F.lit(None).cast("bigint").alias("seq"), "value").unionByName(writes)

    # stretches of a key cover equal spans of seq, as many as its writes need
    spans = writes.groupBy("key").agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.ceil(F.count(F.lit(1)) / WRITES_AT_ONCE).alias("n"))
    spans = spans.where("n > 1")
    share = (F.col("seq") - F.col("low")) / (F.col("high") - F.col("low") + 1)
    rows = rows.join(spans, "key", "left").select("key", "seq", "value", F.coalesce(F.floor(share * F.col("n")), F.lit(0)).alias("part"))

    within = Window.partitionBy("key", "part").orderBy(F.col("seq").asc_nulls_first())
    rows = rows.withColumn("before", F.lag(F.struct("value")).over(within))
    opens, changes = F.col("before").isNull(), ~F.col("before.value").eqNullSafe(F.col("value"))
    changed = F.struct("seq").alias("start")
    parts = rows.groupBy("key", "part").agg(
        F.min_by(F.struct("value"), F.struct("seq")).alias("first"), F.max_by(F.struct("value"), F.struct("seq")).alias("last"),
        F.min(F.struct("seq")).alias("opening"), F.min(F.when(~opens & changes, changed)).alias("change"), F.count_if(~opens & changes).alias("n_changes"),
    )
    order = Window.partitionBy("key").orderBy("part")
    previous = F.lag("last").over(order)
    parts = parts.withColumn("is_new", previous.isNull() | ~previous["value"].eqNullSafe(F.col("first.value")))
    parts = parts.withColumn("n_versions", F.col("n_changes") + F.col("is_new").cast("int")).withColumn("start", F.when(F.col("is_new"), F.col("opening")).otherwise(F.col("change")))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    parts = parts.select(
        "key", "part", "is_new", F.coalesce(F.sum("n_versions").over(earlier), F.lit(0)).alias("n_earlier"), F.first("start", ignorenulls=True).over(later).alias("next_start")
    )

    versions = rows.join(parts, ["key", "part"]).where(F.when(opens, F.col("is_new")).otherwise(changes))
    number = F.row_number().over(within) + F.col("n_earlier")
    following = F.coalesce(F.lead(F.struct("seq")).over(within), F.col("next_start"))
    return versions.select("key", number.cast("bigint").alias("version"), "value", F.col("seq").alias("from_seq"), following["seq"].alias("to_seq"))
