"""General operators on small tables built here, with NULLs, empty strings and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as R
from quarry.operators.wordcount import sort_by_count


@pytest.fixture()
def people(spark):
    rows = [("b", 2), ("B", 1), ("a", None), (None, 5), ("", 3), (" ", 4), ("a", 2)]
    return spark.createDataFrame(rows, "k string, v int")


def test_projection_and_filters(people):
    assert R.project_columns(people, ["k"]).count() == 7
    assert [r.v for r in R.filter_equals(people, "k", "a").collect()] == [None, 2]
    assert R.filter_equals(people, "k", "A").count() == 0
    assert sorted((r.k for r in R.filter_non_empty(people, "k").collect())) == [" ", "B", "a", "a", "b"]
    assert R.filter_contains(people, "k", "a").count() == 2
    with pytest.raises(ValueError):
        R.filter_contains(people, "k", "")


def test_sorts(people):
    assert [r.k for r in R.sort_by_key(people, "k").collect()] == [None, "", " ", "B", "a", "a", "b"]
    shards = R.sort_within_shards(people.where("k IS NOT NULL"), 3, "k").select("k", F.spark_partition_id().alias("p")).collect()
    where = {}
    for r in shards:
        where.setdefault(r.k, set()).add(r.p)
    assert all(len(p) == 1 for p in where.values())
    by_part = {}
    for r in shards:
        by_part.setdefault(r.p, []).append(r.k)
    assert all(ks == sorted(ks) for ks in by_part.values())
    assert R.first_row(people, F.col("v").desc_nulls_last()).collect()[0].v == 5


def test_global_aggregates(spark, people):
    assert R.global_count(people).first().n == 7
    assert R.global_sum(people, "v").first().total == 17
    empty = spark.createDataFrame([], "k string, v int")
    assert R.global_sum(empty, "v").first().total == 0
    assert tuple(R.count_by_predicate(people, F.col("v") > 2).first()) == (3, 4)
    est = R.estimate_ratio(people, F.col("v") > 2, 100.0).first()
    assert (est.hits, est.n) == (3, 7) and abs(est.estimate - 300 / 7) < 1e-12
    assert R.estimate_ratio(empty, F.col("v") > 2, 100.0).first().estimate is None


def test_unions_keep_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([(1, "x")], "v int, k string")
    assert R.union_all(a, b, a).count() == 3
    tagged = R.union_tagged({"alpha": a, "beta.v2": a}).collect()
    assert sorted(r.database_name for r in tagged) == ["alpha", "beta.v2"]


def test_top_n_and_global_positions(spark):
    counts = spark.createDataFrame([(w, n) for w, n in [("b", 2), ("a", 2), ("c", 1), ("é", 3), ("A", 1)]], "word string, n long")
    top = R.top_n(counts, 3, [F.col("n").desc(), F.col("word").asc()]).collect()
    assert [(r.rank, r.word) for r in top] == [(1, "é"), (2, "a"), (3, "b")]
    ranked = R.number_rows(counts.repartition(3), [F.col("n").asc(), F.col("word").asc()]).collect()
    assert sorted((r.position, r.word) for r in ranked) == [(1, "A"), (2, "c"), (3, "a"), (4, "b"), (5, "é")]
    assert [r.word for r in sort_by_count(counts).collect()] == ["A", "c", "a", "b", "é"]


def test_spread_only_repartitions_small_scans(spark):
    small = spark.range(10).coalesce(1)
    assert R.spread(small, 4).rdd.getNumPartitions() == 4
    wide = spark.range(0, 100, 1, 6)
    assert R.spread(wide, 4).rdd.getNumPartitions() == 6
