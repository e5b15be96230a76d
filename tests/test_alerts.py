"""Alerts of a stream against plain Python, for several batch sizes and after a restart. All accounts are made up."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta

import pandas as pd
import pytest

from quarry.streaming.alerts import LANDED_LINES, earliest_of_each, start_exposure_alerts, stream_landed_lines

START = datetime(2026, 10, 1)
HEADER = "name,email,phone,password,card_number,address,city,postal_code,country"


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(2)
    landings = []
    for k in range(8):
        landed, lines = START + timedelta(hours=k), []
        for dataset in rng.sample(["alpha", "beta", "gamma", "Zeta"], 2):
            path = f"leaks/{dataset}/{dataset}.{k}.csv"
            lines += [(path, 1, f"first,e{k},,p,,,,,", landed), (path, 2, HEADER, landed)]
            lines += [(path, n, f"x,e{rng.randrange(300)},,{rng.choice(['hot', f'p{rng.randrange(99)}', ''])},,,,,", landed) for n in range(3, 20)]
        landings.append(lines)
    requests = []
    for i in range(300):
        field = rng.choice(["email", "email", "password", "phone", None])
        value = rng.choice([None, "", "hot", f"e{rng.randrange(300)}", f"p{rng.randrange(99)}", f"E{rng.randrange(9)}"])
        requests.append((i, field, value, START + timedelta(minutes=30 * rng.randrange(-2, 18))))
    return landings, requests


def expected(landings, requests):
    first = {}
    for lines in landings:
        for path, line_no, line, landed in lines:
            values = line.split(",")
            for field, value in (("email", values[1]), ("password", values[3])):
                if line_no > 1 and line != HEADER and value:
                    leak = (landed, path.split("/")[1])
                    first[field, value] = min(leak, first.get((field, value), leak))
    return sorted((i, *first[f, v]) for i, f, v, asked in requests if (f, v) in first and asked < first[f, v][0])


@pytest.mark.parametrize("at_once", [1, 3, None])
def test_same_alerts_for_any_batches_and_after_a_restart(spark, tmp_path, made_up, at_once):
    landings, requests = made_up
    table = spark.createDataFrame(requests, "check_id bigint, field string, value string, asked_at timestamp")

    def run():
        lines = stream_landed_lines(spark, f"{tmp_path}/in", at_once)
        query = start_exposure_alerts(lines, table, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint", available_now=True)
        query.awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/alerts").collect())

    now = time.time()
    for part in (landings[:5], landings[5:]):
        for k, lines in enumerate(part):
            folder = f"{tmp_path}/in/{lines[0][3]:%H}"
            spark.createDataFrame(lines, LANDED_LINES).coalesce(1).write.parquet(folder)
            for name in os.listdir(folder):
                os.utime(f"{folder}/{name}", (now + k, now + k))
        now += 100
        found = run()
    assert found == expected(landings, requests) and len(found) > 9
    assert run() == found


def test_batches_move_no_requests(spark, tmp_path, made_up):
    landings, requests = made_up
    spark.createDataFrame(landings[0], LANDED_LINES).coalesce(1).write.parquet(f"{tmp_path}/in/0")
    table = spark.createDataFrame(requests, "check_id bigint, field string, value string, asked_at timestamp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = start_exposure_alerts(stream_landed_lines(spark, f"{tmp_path}/in"), table, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint", available_now=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    # the leaks move once to the states and once from there to the requests
    assert plan.count("Exchange hashpartitioning") == 2 and "BroadcastExchange" not in plan
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress} == {spark.sparkContext.defaultParallelism}


def test_a_value_is_one_row_across_batches():
    # made-up leaks, equal values one after another; a dataset may have no name
    rows = [("email", "a", 3, "x"), ("email", "a", 2, "y"), ("email", "a", 2, "x"), ("email", "b", 5, None), ("email", "b", 5, None), ("password", "b", 1, "x")]
    for size in range(1, 7):
        batches = [pd.DataFrame(rows[k : k + size], columns=["field", "value", "landed", "database_name"]) for k in range(0, 6, size)]
        found = pd.concat(earliest_of_each(iter([batches[0][:0], *batches])))
        assert sorted(zip(found["field"], found["value"], found["landed"], strict=True)) == [("email", "a", 2), ("email", "b", 5), ("password", "b", 1)]
        assert found["database_name"][found["value"] == "a"].tolist() == ["x"]
    assert list(earliest_of_each(iter([batches[0][:0]]))) == []


def test_known_leaks_are_kept_by_spark(spark, tmp_path, made_up):
    landings, requests = made_up
    for k, lines in enumerate(landings):
        spark.createDataFrame(lines, LANDED_LINES).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
    table = spark.createDataFrame(requests, "check_id bigint, field string, value string, asked_at timestamp")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")  # so that the leaks of a value reach Python in several batches
    try:
        query = start_exposure_alerts(stream_landed_lines(spark, f"{tmp_path}/in"), table, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint", available_now=True)
        query.awaitTermination()
    finally:
        spark.conf.set(key, before)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/alerts").collect()) == expected(landings, requests)
    # no Python call for each value, and equal values follow one another where they are made one row
    assert {p["stateOperators"][0]["operatorName"] for p in query.recentProgress} == {"dedupe"}
    plan = query._jsq.explainInternal(False)
    assert plan.count("SortMergeJoin") == 2 and plan.index("SortMergeJoin") < plan.index("MapInPandas") < plan.rindex("SortMergeJoin") < plan.rindex("MapInPandas")
