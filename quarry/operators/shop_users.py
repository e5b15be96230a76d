"""What the users of a shop have in common, and when they come back.

Lines with more than nine fields are left out: a comma in their price moves the user to another field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import shop as S

PRODUCTS_AT_ONCE = 256  # products of one user that a task pairs with all others of that user


def _user_lines(lines: DataFrame, *names: str) -> DataFrame:
    """Fields ``names`` of the lines that tell a user, '' where absent."""
    parts = S.split_fields("line")
    return lines.where(F.size(parts) <= len(S.SHOP_FIELDS)).select(*(S.field(parts, n).alias(n) for n in names)).where("user_id != ''")


def related_products(lines: DataFrame, n_related: int = 10) -> DataFrame:
    """``(product_id, rank, related_id, n_users, similarity)``: the products whose users are most alike.

    Similarity is the number of users of both products divided by that of users of either. The pairs of a user's products are
    counted where they are made, so only counts are shuffled. A user of very many products is dealt to several tasks, and so are a
    popular product's pairs, of which each task passes on its best ``n_related``.
    """
    used = _user_lines(lines, "event_time", "product_id", "user_id").where("product_id != '' AND event_time != 'event_time'")
    used = used.select("user_id", "product_id").distinct()
    sizes = used.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PRODUCTS_AT_ONCE).cast("int").alias("parts"))
    used = used.join(sizes, "user_id")
    left = used.select("user_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"))
    right = used.select("user_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["user_id", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_users"))

    users = used.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(users.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
    pairs = pairs.join(users.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
    similarity = F.col("n_users") / (F.col("n_a") + F.col("n_b") - F.col("n_users"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")))
    pairs = pairs.select(F.inline(both), "n_users", similarity.alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_related)
    return ranked.select("product_id", "rank", "related_id", "n_users", "similarity")


def weekly_retention(lines: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_later, n_users, share)``: of the users first seen in a week, how many came back how much later.

    Weeks start on Monday, UTC, and follow the event times.
    """
    seen = _user_lines(lines, "event_time", "user_id").where(S.parse_event_time(F.col("event_time")).isNotNull())
    week = F.trunc(F.substring("event_time", 1, 10).try_cast("date"), "week")
    seen = seen.select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))  # a user has one row a week
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = seen.withColumn("cohort_week", cohort).groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "n_users", (F.col("n_users") / size).alias("share"))
