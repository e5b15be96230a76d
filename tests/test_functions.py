"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import accounts as A
from quarry.functions import shop as S


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_category_key_and_levels(spark):
    rows = [
        ("electronics.phone", "acme", "ELECTRONICS", "ELECTRONICS", "PHONE"),
        ("", "acme", "acme", None, None),
        (".misc", "acme", "acme", None, "MISC"),
        ("sport.", "b", "SPORT", "SPORT", None),
        (".", "  Zeta", "  Zeta", None, None),
        ("auto..parts", "", "AUTO", "AUTO", ""),
        ("kids.toys..set", "", "KIDS", "KIDS", "TOYS"),
        ("Appliances.kitchen", "", "APPLIANCES", "APPLIANCES", "KITCHEN"),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "code string, brand string")
    general, sub = S.category_levels(F.col("code"))
    got = df.select(S.key_category_or_brand(F.col("code"), F.col("brand")), general, sub).collect()
    assert [tuple(r) for r in got] == [r[2:] for r in rows]


def test_price_rules(spark):
    texts = ["", " 9.99", "1e3", "12", "abc", "N/A", "-", "5.", ".5", "+2.50", "\t7", "12d", "NaN", "1e25", "0.000000001"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    price = S.price_parts(F.col("p"))
    got = df.select(S.price_is_valid(F.col("p")), price["exact"], price["rest"], S.price_number(F.col("p"), empty=None)).collect()
    valid = [r[0] for r in got]
    assert valid == [True, True, True, True, False, False, False, True, True, True, True, False, False, True, True]
    assert [r[1] for r in got[:4]] == [0, Decimal("9.99"), 1000, 12] and got[10][1] == 7 and all(r[2] is None for r in got[:13])
    # prices that the decimal type can't hold are kept as DOUBLE
    assert [tuple(r)[1:] for r in got[13:]] == [(None, 1e25, 1e25), (None, 1e-9, 1e-9)]
    assert [r[3] for r in got[:5]] == [None, 9.99, 1000, 12, None]
    total = df.select(price.alias("price")).agg(S.price_total()).first()[0]
    assert total == 1e25 + 2031.99


def test_event_time_parsing(spark):
    texts = ["2026-10-01 15:13:47 UTC", "2026-10-08T01:43:43", "0000-00-00 00:00:00", "2026-02-30 00:00:00", "event_time", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = S.parse_event_time(F.col("t"))
    got = df.select(ts.cast("string"), S.date_key(F.col("t"), ts), S.is_strict_event_time(F.col("t"))).collect()
    assert got[0][0] == "2026-10-01 15:13:47" and got[0][1] == 20261001 and got[0][2]
    assert got[1][0] == "2026-10-08 01:43:43" and not got[1][2]
    assert all(r[0] is None and r[1] is None and not r[2] for r in got[2:])


def test_dataset_naming(spark):
    df = spark.createDataFrame([("leaks/kiosk.io.backup/kiosk.io.backup.00100a.csv",), ("leaks/my site/my site.0.csv",)], "p string")
    got = df.select(*[A.dataset_name(F.col("p"), n) for n in ("stem", "prefix", "directory")]).collect()
    assert tuple(got[0]) == ("kiosk.io.backup.00100a", "kiosk", "kiosk.io.backup")
    assert tuple(got[1]) == ("my site.0", "my site", "my site")


def test_account_parsing_and_field_count(spark):
    # made-up account lines for the test
    lines = [
        '"Venn, Orla",orla@x.test,1, p w ,c,"1 Lane, Flat 2",City,00,ZZ',
        "a,b,c,d",
        'x,"un""q",,,,,,,',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(A.parse_account(F.col("line")).alias("r"), A.csv_field_count(F.col("line")).alias("n")).collect()
    assert got[0].r.name == "Venn, Orla" and got[0].r.password == " p w " and got[0].r.address == "1 Lane, Flat 2"
    assert got[0].n == 9 and got[1].n == 4 and got[2].n == 9
    assert got[1].r.card_number is None and got[2].r.email == 'un"q' and got[2].r.phone is None


def test_quotes_open_at_the_start_of_a_field(spark):
    from quarry.functions.accounts import csv_field_count

    for line, n in (('a,"b, c",d', 3), ('5" x,b,6" y,d', 4), ('"a ""b"", c",d', 2), ('"",,"x"', 3)):
        assert one(spark, csv_field_count(F.col("s")), line) == n, line
