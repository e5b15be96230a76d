"""What a shop will sell: purchases expected per day and the stock that lasts for a week.

A purchase is a line of that event type with a valid time. Equal lines are one purchase. Days are UTC. Both reports take the purchases
per day, a small table next to the lines, and read it several times: write it first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import shop as S

TEST_DAYS = 7
PRIOR_WEEKS = 2  # weeks of even sales that each weekday's share starts from
SIMULATED_WEEKS = 20_000  # the share of weeks that a stock lasts is then known to within 0.002, one standard error
COVERED = 0.95


def daily_purchases(lines: DataFrame, name: str, key: Callable[[Column], Column]) -> DataFrame:
    """``(<name>, day, n)``: purchases per day of each non-empty ``key`` of a line's fields."""
    parts = S.split_fields("line")
    bought = lines.select("line").distinct().where(F.lower(S.field(parts, "event_type")) == "purchase")
    time = S.field(parts, "event_time")
    day = F.when(S.parse_event_time(time).isNotNull(), F.substring(time, 1, 10).try_cast("date"))
    return bought.select(key(parts).alias(name), day.alias("day")).where(f"{name} != '' AND day IS NOT NULL").groupBy(name, "day").agg(F.count(F.lit(1)).alias("n"))


def category_purchases(lines: DataFrame) -> DataFrame:
    """``(key, day, n)``: purchases per day of each category, or of the brand where there is none."""
    return daily_purchases(lines, "key", lambda parts: S.key_category_or_brand(S.field(parts, "category_code"), S.field(parts, "brand")))


def product_purchases(lines: DataFrame) -> DataFrame:
    """``(product_id, day, n)``: purchases per day of each product."""
    return daily_purchases(lines, "product_id", lambda parts: S.field(parts, "product_id"))


def forecast_demand(sales: DataFrame) -> DataFrame:
    """``(key, day, forecast, actual)``: purchases per category or brand on each of the last seven days, as expected from the days before.

    A key's daily mean is multiplied by the share that its weekday has in all sales. Keys that were never bought before have no forecast,
    and neither has a shop with no more than seven days.
    """
    span = sales.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), TEST_DAYS - 1).alias("test")).where("first < test")
    first, test = span.select("first").scalar(), span.select("test").scalar()

    days = span.select(F.explode(F.sequence("first", F.date_sub("test", 1))).alias("day"))
    days = days.join(sales.groupBy("day").agg(F.sum("n").alias("n")), "day", "left").fillna(0, ["n"])
    mean = days.agg(F.avg("n")).scalar()
    share = (F.sum("n") + PRIOR_WEEKS * mean) / ((F.count(F.lit(1)) + PRIOR_WEEKS) * mean)
    shares = days.groupBy(F.weekday("day").alias("weekday")).agg(share.alias("share"))  # seven rows

    means = sales.where(F.col("day") < test).groupBy("key").agg((F.sum("n") / F.datediff(test, first)).alias("mean"))
    wanted = means.select("key", "mean", F.explode(F.sequence(test, F.date_add(test, TEST_DAYS - 1))).alias("day"))
    wanted = wanted.withColumn("weekday", F.weekday("day")).join(F.broadcast(shares), "weekday", "left")
    found = wanted.join(sales, ["key", "day"], "left")
    return found.select("key", "day", (F.col("mean") * F.coalesce("share", F.lit(1.0))).alias("forecast"), F.coalesce("n", F.lit(0)).alias("actual"))


def stock_levels(sales: DataFrame, seed: int = 7, covered: float = COVERED) -> DataFrame:
    """``(product_id, n_purchases, stock_level)``: the least stock of a product that lasts in ``covered`` of the simulated weeks.

    A week is seven days drawn from all days between the first and the last purchase. The same weeks are drawn for every product, from the
    seed alone, so a product takes one pass over them and the result doesn't depend on how products are dealt to tasks.
    """
    first, n_days = sales.agg(F.min("day")).scalar(), sales.agg(F.datediff(F.max("day"), F.min("day")) + 1).scalar()
    days = F.collect_list(F.struct(F.datediff("day", first).alias("day"), "n")).alias("sales")
    products = sales.groupBy("product_id").agg(F.sum("n").alias("n_purchases"), days)  # a product has one entry a day
    products = products.select("product_id", "n_purchases", F.col("sales.day").alias("days"), F.col("sales.n").alias("sold"), n_days.alias("n_days"))
    last = math.ceil(covered * SIMULATED_WEEKS) - 1

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weeks = per_day = None
        for batch in batches:
            if weeks is None and len(batch):
                per_day = np.zeros(batch["n_days"].iloc[0], np.int64)
                weeks = np.random.default_rng(seed).integers(0, len(per_day), (7, SIMULATED_WEEKS))
            levels = []
            for days, sold in zip(batch["days"], batch["sold"], strict=True):
                per_day[days] = sold
                levels.append(np.partition(per_day[weeks].sum(axis=0), last)[last])
                per_day[days] = 0
            yield batch[["product_id", "n_purchases"]].assign(stock_level=np.array(levels, np.int64))

    return products.mapInPandas(simulate, "product_id string, n_purchases bigint, stock_level bigint")
