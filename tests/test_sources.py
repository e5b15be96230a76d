"""File readers and sinks on files written by the test (all content made up)."""

from __future__ import annotations

import os
import random

from quarry.operators import shop as shop_ops
from quarry.operators.exposure import account_records
from quarry.sinks.tables import CSV_READ_OPTIONS, sink_csv
from quarry.sinks.text import read_text_tsv, read_text_tuple, sink_text_tsv, sink_text_tuple
from quarry.sources.catalog import register_default_names_table, register_shop_events_table


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def test_text_sinks_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("a\tb", 1.5), ("(x,y)", 1.2345678e7), ("", 0.1)], "key string, value double")
    sink_text_tuple(df, "key", "value", f"{tmp_dir}/tuple")
    back = read_text_tuple(spark, f"{tmp_dir}/tuple")
    assert sorted((r.key, float(r.value)) for r in back.collect()) == sorted(map(tuple, df.collect()))
    sink_text_tsv(df.where("key <> 'a\tb'"), "key", "value", f"{tmp_dir}/tsv")
    assert sorted((r.key, float(r.value)) for r in read_text_tsv(spark, f"{tmp_dir}/tsv").collect()) == [("", 0.1), ("(x,y)", 1.2345678e7)]


def test_csv_sink_keeps_spaces_quotes_and_nulls(spark, tmp_dir):
    df = spark.createDataFrame([("  a, b ", 'q"x', None)], "a string, b string, c string")
    sink_csv(df, f"{tmp_dir}/csv")
    back = spark.read.schema("a string, b string, c string").options(**CSV_READ_OPTIONS).csv(f"{tmp_dir}/csv")
    assert back.collect() == df.collect()


def test_catalog_tables_over_shop_files(spark, tmp_dir):
    lines = [
        "2019-10-01 00:00:00 UTC,view,1,10,electronics.phone,acme,100.50,u1,s1",
        "2019-10-01T00:00:01,purchase,2,11,,  zeta, 9.99,u2,s2,extra",
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
        "0000-00-00 00:00:00,view,3,12,.misc,acme,abc,u3",
        "",
    ]
    write(f"{tmp_dir}/shop/2019-Oct/events-0.csv", "\n".join(lines) + "\n")
    typed = register_shop_events_table(spark, "test_shop_typed", f"{tmp_dir}/shop")
    table_rows = sorted(map(tuple, typed.collect()), key=repr)
    df = spark.createDataFrame([("p", i + 1, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    assert table_rows == sorted(map(tuple, shop_ops.typed_shop_events(df).collect()), key=repr)
    assert sorted(map(tuple, spark.newSession().table("test_shop_typed").collect()), key=repr) == table_rows
    raw = register_default_names_table(spark, "test_shop_raw", f"{tmp_dir}/shop")
    got = {r.key: r.value for r in shop_ops.category_totals_table(raw).collect()}
    # the empty code is NULL so the brand (spaces kept) is the key; '.misc' gives the key ''
    assert got == {"ELECTRONICS": 100.5, "  zeta": 9.99, "CATEGORY_CODE": None, "": None}


def test_text_pairs_read_back_unchanged(spark, tmp_dir):
    from quarry.sinks.text import read_text_tsv, read_text_tuple, sink_text_tsv, sink_text_tuple

    keys = ["a\x85b", "a\u2028b", "\u2029", "a\tb", "a,b", "(a)", ""]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int")
    for name, sink, read in (("tsv", sink_text_tsv, read_text_tsv), ("tuple", sink_text_tuple, read_text_tuple)):
        sink(df, "k", "v", f"{tmp_dir}/{name}")
        assert {(r.key, r.value) for r in read(spark, f"{tmp_dir}/{name}").collect()} == {(k, str(i)) for i, k in enumerate(keys)}
