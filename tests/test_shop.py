"""Shop-event jobs: hand-built lines with odd rows, and the reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from tables import duck_rows, rows_of

from quarry.operators import shop as ops
from quarry.plans import shop

# Shop lines made up for the test: the fixture rows plus a header, a bad price, short and long
# rows, odd category codes and an empty line.
LINES = [
    "2019-10-01 00:00:00 UTC,view,1,10,electronics.phone,acme,100.50,u1,s1",
    "2019-10-01 00:00:01 UTC,purchase,2,11,Electronics.audio.buds,,20.25,u2,s2",
    "2019-10-02 09:00:00 UTC,cart,3,12,,acme,5.00,u1,s1",
    "2019-11-01 00:00:00 UTC,view,4,13,,,7.00,u3,s3",
    "2019-10-31 23:59:59 UTC,view,5,14,kids,zeta,,u3,s3",
    "2019-11-02 12:00:00 UTC,view,6,15,.misc,acme,1.25,u4,s4",
    "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
    "2019-11-02 12:00:00 UTC,VIEW,7,16,toys.cars,b,abc,u5,s5",
    "2019-11-02 12:00:00,view,8,17",
    "",
    "2019-11-02T12:00:00,view,9,18,auto..parts,b,12,50,u6,s6",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(
        [(f"shop/2019-{'Oct' if i < 3 else 'Nov'}/events-0.csv", i + 1, s) for i, s in enumerate(LINES)],
        "path string, line_no bigint, line string",
    )


def test_category_totals_rules(lines):
    totals, rejected = ops.category_totals(lines)
    got = dict((r.key, r.value) for r in totals.collect())
    assert got == {"ELECTRONICS": 120.75, "KIDS": 0.0, "acme": 6.25, "AUTO": 12.0}
    # the header's price text 'price' is not a number, so the header is rejected like 'abc'
    assert sorted(r.line_no for r in rejected.collect()) == [7, 8]


def test_weighted_counts_count_lines_with_a_price(lines):
    got = {r.key: r.value for r in ops.category_weighted_counts(lines, 1.0).collect()}
    assert got["ELECTRONICS"] == 2 and got["KIDS"] == 0 and got["acme"] == 2 and got["TOYS"] == 1
    assert got["CATEGORY_CODE"] == 1


def test_table_form_keeps_null_and_empty_keys(spark):
    raw = spark.createDataFrame(
        [("electronics.phone", "acme", "100.50"), ("", "acme", "5.00"), (None, "acme", "5.00"), (None, None, "7.00"),
         ("kids", "zeta", None), (".misc", "acme", "1.25"), ("toys", "b", "abc")],
        "_c4 string, _c5 string, _c6 string",
    )
    got = {r.key: r.value for r in ops.category_totals_table(raw).collect()}
    assert got == {"ELECTRONICS": 100.5, "": 6.25, "acme": 5.0, None: 7.0, "KIDS": None, "TOYS": None}


def test_quarantine_reasons(lines):
    got = {r.line_no: r.reason for r in ops.shop_line_quarantine(lines).collect()}
    assert got == {7: "header", 8: "bad_price", 9: "short", 10: "empty", 11: "long"}


def test_enrich_and_late_lines(lines):
    enriched = {r.line_no: r for r in ops.enrich_shop_events(lines).collect()}
    assert 7 not in enriched and 10 not in enriched and 8 not in enriched
    assert enriched[6].category_general is None and enriched[6].subcategory == "MISC"
    assert enriched[11].subcategory == "" and enriched[2].event_type == "PURCHASE"
    late = ops.late_shop_lines(lines).collect()
    assert [(r.line_no, r.file_month) for r in late] == [(5, "2019-Nov")]


@pytest.mark.parametrize(
    "name",
    [
        "category_totals",
        "category_totals_by_month",
        "purchase_totals_by_category",
        "category_weighted_counts",
        "top_category_keys",
        "shop_line_quarantine",
        "enrich_shop_events",
        "category_subcategory_totals",
        "late_shop_lines",
        "daily_event_counts",
        "category_totals_by_event_type",
        "top_products_by_events",
        "shop_session_funnel",
    ],
)
def test_against_reference_sql(spark, sf001, name):
    sql = getattr(shop, name.upper() + "_SQL")
    assert rows_of(getattr(shop, name)(spark, sf001)) == duck_rows(sf001, sql)


def test_sharded_output_puts_each_key_in_one_sorted_shard(spark, sf001):
    df = shop.category_totals_sharded(spark, sf001)
    rows = df.collect()
    assert {r.shard for r in rows} <= {0, 1, 2, 3}
    assert len({r.key for r in rows}) == len(rows)
    assert sorted((r.key, r.value) for r in rows) == sorted(duck_rows(sf001, shop.CATEGORY_TOTALS_SQL))


def test_partitioned_table_reads_back_every_enriched_row(spark, sf001):
    back = shop.load_enriched_events_partitioned(spark, sf001)
    expected = ops.enriched_for_table(shop.shop_lines(spark, sf001))
    assert back.count() == expected.count()
    assert back.exceptAll(expected.select(*back.columns)).count() == 0
    daily = {(r.date_key, r.event_type): (r.n_events, r.total) for r in shop.daily_event_counts(spark, sf001).collect()}
    direct = ops.daily_event_counts(expected).collect()
    assert daily == {(r.date_key, r.event_type): (r.n_events, r.total) for r in direct}


def test_subcategory_totals_match_enriched_rows(spark, sf001):
    enriched = shop.enrich_shop_events(spark, sf001)
    counts = {(r.category_general, r.subcategory): r.n_events for r in shop.category_subcategory_totals(spark, sf001).collect()}
    direct = enriched.groupBy("category_general", "subcategory").count().collect()
    assert counts == {(r.category_general, r.subcategory): r["count"] for r in direct}


def test_header_lines_are_no_sessions_or_products(spark):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    rows = [header, "t,view,1,2,a.b,x,1,u,s1", "t,CART,1,2,a.b,x,1,u,s1", "t,view,3,2,a.b,x,12,50,u,s2", "t,view,3,2,a.b,x,1,u,", ""]
    lines = spark.createDataFrame([("shop/2026-Oct/e.csv", i + 1, r) for i, r in enumerate(rows)], "path string, line_no long, line string")
    assert [tuple(r) for r in ops.session_funnel(lines).collect()] == [("2026-Oct", 1, 1, 1, 0)]
    assert [tuple(r) for r in ops.top_products_by_events(lines).collect()] == [("2026-Oct", 1, "1", 2), ("2026-Oct", 2, "3", 2)]
