"""Keyed upserts and wide-column cells on small made-up tables."""

from __future__ import annotations

from tables import duck_rows, rows_of

from quarry.plans import keyvalue
from quarry.sinks.keyed import sink_upsert, sink_wide_column, upsert
from quarry.sources.keyed import cells_to_rows, scan_keyed


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_dir):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    inc = spark.createDataFrame([("b", 20, 1), ("c", 3, 1), (None, 9, 1)], "key string, value int, seq long")
    once = sink_upsert(base, inc, ["key"], "seq", ["value"], f"{tmp_dir}/once")
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 20), ("c", 3)]
    assert spark.read.parquet(f"{tmp_dir}/once_rejected").count() == 1
    twice = sink_upsert(once, inc, ["key"], "seq", ["value"], f"{tmp_dir}/twice")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    summary = keyvalue.table_summary(once).first()
    assert (summary.n, summary.total, summary.first_key, summary.first_value) == (3, 24, "a", 1)
    assert scan_keyed(spark, f"{tmp_dir}/once", "key", "b").collect()[0].value == 20


def test_upsert_ties_and_nulls(spark):
    base = spark.createDataFrame([("k", 5), ("Key", 7)], "key string, value int")
    inc = spark.createDataFrame(
        [("k", None, 3), ("k", 4, 3), ("k", 1, 2), ("key", None, 1), ("key", None, 1)], "key string, value int, seq long"
    )
    merged, _ = upsert(base, inc, ["key"], "seq", ["value"])
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted([("k", 4), ("Key", 7), ("key", None)], key=repr)


def test_empty_table_summary(spark):
    empty = spark.createDataFrame([], "key string, value int")
    assert tuple(keyvalue.table_summary(empty).first()) == (0, 0, None, None)


def test_cells_last_write_wins_and_read_back(spark, tmp_dir):
    rows = spark.createDataFrame([("w", 1, 1), ("w", 5, 2), ("v", 2, 1)], "word string, n long, seq long")
    cells = sink_wide_column(rows, "word", {"n": ("number", "word")}, f"{tmp_dir}/cells", seq="seq")
    assert sorted((r.row_key, r.value) for r in cells.collect()) == [("v", "2"), ("w", "5")]
    again = sink_wide_column(rows.where("word = 'v'"), "word", {"n": ("number", "word")}, f"{tmp_dir}/again", existing=cells)
    assert sorted((r.row_key, r.value) for r in again.collect()) == [("v", "2"), ("w", "5")]
    back = cells_to_rows(again, "word", {("number", "word"): ("n", "bigint"), ("other", "x"): ("x", "string")})
    assert sorted(map(tuple, back.collect())) == [("v", 2, None), ("w", 5, None)]


def test_kv_jobs_against_reference_sql(spark, sf001):
    assert rows_of(keyvalue.kv_upsert(spark, sf001)) == duck_rows(sf001, keyvalue.KV_UPSERT_SQL)
    assert rows_of(keyvalue.kv_table_summary(spark, sf001)) == duck_rows(sf001, keyvalue.KV_TABLE_SUMMARY_SQL)


def test_bucketed_store_is_joined_without_shuffling_the_base(spark, tmp_dir):
    import contextlib
    import io

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions
    base = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "key string, value int")
    first = spark.createDataFrame([("k1", 100, 1), ("new", 7, 1)], "key string, value int, seq long")
    store = sink_upsert(base, first, ["key"], "seq", ["value"], f"{tmp_dir}/s1", buckets=buckets, table="kv_store_test_1")
    second = spark.createDataFrame([("k2", 200, 2), ("k1", None, 2), (None, 1, 2)], "key string, value int, seq long")
    merged, _ = upsert(store, second, ["key"], "seq", ["value"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merged.explain()
    plan = out.getvalue()
    # the store is read bucketed; the only exchanges are the incoming writes' aggregate shuffle
    # and the hashing of the winners into the store's buckets
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(") == 2
    assert f", {buckets}), ENSURE_REQUIREMENTS" in plan
    got = {r.key: r.value for r in merged.collect()}
    assert got["k1"] is None and got["k2"] == 200 and got["new"] == 7 and len(got) == 201
