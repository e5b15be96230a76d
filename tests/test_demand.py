"""Forecasts, stock levels and open carts against plain Python over whole tables and on made-up lines."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarry.operators import shop_demand
from quarry.plans import shop
from quarry.streaming import carts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def shop_texts(folder):
    return pq.read_table(f"{folder}/shop_lines.parquet").column("line").to_pylist()


def event_time(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?", text):
        return None
    try:
        return datetime.strptime(text[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def purchases(texts, key):
    sales = Counter()
    for line in set(texts):
        fields = line.split(",") + [""] * 9
        time = event_time(fields[0])
        if fields[1].lower() == "purchase" and time and key(fields):
            sales[key(fields), time.date()] += 1
    return sales


def test_forecast_category_demand(spark, folder):
    sales = purchases(shop_texts(folder), lambda f: f[4].split(".")[0].upper() or f[5])
    first, last = min(d for _, d in sales), max(d for _, d in sales)
    test = last - timedelta(6)
    trained = Counter()
    for (key, day), n in sales.items():
        if day < test:
            trained[key] += n
    found = shop.forecast_category_demand(spark, folder).collect()
    week = [test + timedelta(k) for k in range(7)]
    assert sorted((r.key, r.day, r.actual) for r in found) == sorted((key, day, sales[key, day]) for key in trained for day in week)
    assert min(r.forecast for r in found) >= 0
    even = sum((trained[r.key] / (test - first).days - r.actual) ** 2 for r in found)
    error = sum((r.forecast - r.actual) ** 2 for r in found)
    assert error <= 1.25 * even, (error, even)


def test_forecast_needs_more_than_a_week(spark):
    # made-up purchases
    week = spark.createDataFrame([(f"2026-03-0{d} 10:00:00 UTC,purchase,1,1,a.b,x,1,u,s",) for d in range(1, 8)], "line string")
    assert shop_demand.forecast_demand(shop_demand.category_purchases(week)).collect() == []
    assert shop_demand.forecast_demand(shop_demand.category_purchases(week.limit(0))).collect() == []
    assert shop_demand.stock_levels(shop_demand.product_purchases(week.limit(0))).collect() == []
    longer = week.union(spark.createDataFrame([("2026-03-08T00:00:00,PURCHASE,1,1,,x,1,u,s",)], "line string"))
    forecast = shop_demand.forecast_demand(shop_demand.category_purchases(longer))
    assert {(r.key, str(r.day), r.actual) for r in forecast.collect()} == {("A", f"2026-03-0{d}", int(d < 8)) for d in range(2, 9)}


def test_product_stock_levels(spark, folder):
    sales = purchases(shop_texts(folder), lambda f: f[2])
    n_days = (max(d for _, d in sales) - min(d for _, d in sales)).days + 1
    sold = defaultdict(list)
    for (product, _), n in sales.items():
        sold[product].append(n)
    found = shop.product_stock_levels(spark, folder).collect()
    assert {r.product_id: r.n_purchases for r in found} == {p: sum(n) for p, n in sold.items()} and len(found) == len(sold)
    for r in found:
        day = np.bincount(sold[r.product_id] + [0] * (n_days - len(sold[r.product_id]))) / n_days
        week = np.ones(1)
        for _ in range(7):
            week = np.convolve(week, day)
        assert week[: r.stock_level + 1].sum() >= 0.94 and week[: r.stock_level].sum() < 0.96


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_open_carts_for_any_order_of_files_and_after_a_restart(spark, tmp_path, sf001):
    texts = shop_texts(sf001)
    # made-up events: a removal at the time of its cart event, an older cart event that comes last
    texts += ["2030-01-01 00:00:00,cart,p1,,,,,made-up,", "2030-01-01T00:00:00 UTC,Remove_From_Cart,p1,,,,,made-up,", "2030-01-02 00:00:00,purchase,p2,,,,,made-up,"]
    texts += ["2030-01-03 00:00:00,CART,p3,,,,,made-up", "2030-01-01 00:00:00,cart,p2,,,,,made-up,"]
    latest = {}
    for line in texts:
        f = line.split(",")
        time = event_time(f[0])
        if 8 <= len(f) <= 9 and f[2] and f[7] and time and f[1].lower() in ("cart", "remove_from_cart", "purchase"):
            event = (time.timestamp(), f[1].lower() != "cart")
            latest[f[7], f[2]] = max(event, latest.get((f[7], f[2]), event))
    expected = {(*key, at) for key, (at, is_out) in latest.items() if not is_out}
    for order in (1, -1):
        at = tmp_path / str(order)
        for part in (slice(0, None, 2), slice(1, None, 2)):
            # the second start finds the files of the first one done
            write(at / "in" / f"{part.start}.csv", texts[::order][part])
            query = carts.start_open_carts(carts.stream_shop_lines(spark, f"{at}/in", 1), f"{at}/out", f"{at}/checkpoint", available_now=True)
            query.awaitTermination()
        found = carts.read_open_carts(spark, f"{at}/out").selectExpr("user_id", "product_id", "unix_seconds(added_at) AS at").collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
        assert ("made-up", "p3") in {(r.user_id, r.product_id) for r in found}
