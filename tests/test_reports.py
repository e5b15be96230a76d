"""Reports on leaks, shop users, keyed values and keywords against plain Python over whole tables."""

from __future__ import annotations

import csv
import hashlib
import itertools
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.operators import history, leaks, shop_users, wordcount
from quarry.plans import exposure, keyvalue, shop, words
from quarry.session import new_output_dir

FIELDS = ["name", "email", "phone", "password", "card_number", "address", "city", "postal_code", "country"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(folder):
    for r in table(folder, "dump_lines"):
        if r["line_no"] > 1 and r["line"] != ",".join(FIELDS):
            (values,) = list(csv.reader([r["line"]])) or [[]]
            yield r, dict(zip(FIELDS, [v or None for v in values[:9]] + [None] * 9, strict=False))


def test_leak_novelty(spark, folder):
    landed, n, held = {}, Counter(), defaultdict(set)
    for r in table(folder, "dump_lines"):
        landed[r["path"]] = min(r["landed_at"], landed.get(r["path"], r["landed_at"]))
    for r, record in records(folder):
        n[r["path"]] += 1
        if record["email"] is not None:
            held[r["path"]].add(record["email"])
    seen, expected = set(), {}
    for path in sorted(landed, key=lambda p: (landed[p], p)):
        new = held[path] - seen
        seen |= new
        expected[path] = (n[path], len(held[path]), len(new), len(new) / len(held[path]) if held[path] else None)
    found = exposure.leak_novelty(spark, folder).collect()
    assert {r.path: tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
    assert sum(r.n_new for r in found) == len(seen)


def test_exposure_notices(spark, folder):
    expected = {}
    for r, record in records(folder):
        email = (record["email"] or "").strip(" ").lower()
        if email:
            when, datasets, leaked = expected.setdefault(email, [r["landed_at"], set(), set()])
            expected[email][0] = min(when, r["landed_at"])
            datasets.add(r["path"].split("/")[-2])
            leaked |= {f for f in FIELDS if f != "email" and record[f] is not None}
    found = exposure.exposure_notices(spark, folder).withColumn("at", F.unix_micros("first_landed_at")).collect()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    got = {r.email: (r.at, r.n_datasets, r.datasets, r.leaked) for r in found}
    assert got == {
        e: ((w.replace(tzinfo=timezone.utc) - epoch) // timedelta(microseconds=1), len(d), ",".join(sorted(d)), ",".join(f for f in FIELDS if f in k))
        for e, (w, d, k) in expected.items()
    }


def test_password_range_index(spark, folder):
    expected = Counter(record["password"] for _, record in records(folder) if record["password"] is not None)
    index = exposure.password_range_index(spark, folder)
    assert {(r.prefix + r.suffix): r.n_records for r in index.collect()} == {hashlib.sha1(p.encode()).hexdigest().upper(): n for p, n in expected.items()}
    files = index.select("prefix", F.col("_metadata.file_path").alias("file")).distinct()
    assert files.groupBy("prefix").count().where("count > 1").count() == 0
    password, n = expected.most_common(1)[0]
    assert exposure.times_leaked(index, password) == n and exposure.times_leaked(index, "never leaked, made up") == 0


def event_time(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?", text):
        try:
            return datetime.fromisoformat(text[:19].replace("T", " "))
        except ValueError:
            return None


def is_price(text):
    return re.fullmatch(r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)?", text.strip())


def test_clean_shop_events(spark, folder):
    lines = table(folder, "shop_lines")
    skipped, bad, texts = 0, [], defaultdict(list)
    for r in lines:
        f = r["line"].split(",")
        if r["line"] == "" or f[0] == "event_time":
            skipped += 1
            continue
        if len(f) == 10 and re.fullmatch("[0-9]+", f[6]) and re.fullmatch("[0-9]{2}", f[7]):
            f = f[:6] + [f"{f[6]}.{f[7]}"] + f[8:]
        if len(f) != 9 or not is_price(f[6]) or not event_time(f[0]):
            bad.append((r["path"], r["line_no"]))
        else:
            texts[r["line"]].append((r["path"], r["line_no"], f))
    expected = sorted(
        (*min(c)[:2], event_time(f[0]).isoformat(sep=" "), f[1].upper(), *f[2:6], float(f[6].strip() or 0), f[7], f[8], len(c)) for c in texts.values() for f in [c[0][2]]
    )
    out = shop.clean_shop_events(spark, folder)
    found = sorted(tuple(r) for r in out.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss")).collect())
    assert found == expected
    quarantine = spark.read.parquet(os.path.dirname(out.inputFiles()[0]).replace("/events", "/quarantine"))
    assert sorted((r.path, r.line_no) for r in quarantine.collect()) == sorted(bad)
    assert skipped + len(bad) + sum(r[-1] for r in found) == len(lines)


def users_of_products(lines):
    users = defaultdict(set)
    for line in lines:
        f = line.split(",")
        if 8 <= len(f) <= 9 and f[0] != "event_time" and f[2] and f[7]:
            users[f[2]].add(f[7])
    return users


def expected_related(lines, n=10):
    users, shared = users_of_products(lines), defaultdict(list)
    products = defaultdict(set)
    for p, u in users.items():
        for user in u:
            products[user].add(p)
    for p in users:
        for q in set().union(*(products[u] for u in users[p])) - {p}:
            both = len(users[p] & users[q])
            shared[p].append((-both / len(users[p] | users[q]), q, both))
    return {(p, k + 1, q, both, -s) for p, found in shared.items() for k, (s, q, both) in enumerate(sorted(found)[:n])}


def test_related_products(spark, folder):
    found = [tuple(r) for r in shop.related_products(spark, folder).collect()]
    assert set(found) == expected_related([r["line"] for r in table(folder, "shop_lines")]) and len(set(found)) == len(found)


def test_related_products_of_a_hot_user_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(shop_users, "PRODUCTS_AT_ONCE", 7)
    # made-up events: one user looks at everything, and everybody at one product
    events = [f"t,view,{p},,,,1,{u},s" for p in range(60) for u in ("all", f"u{p % 9}")] + [f"t,view,hot,,,,1,u{k},s" for k in range(9)]
    found = shop_users.related_products(spark.createDataFrame([(e,) for e in events], "line string"))
    assert {tuple(r) for r in found.collect()} == expected_related(events)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan  # tasks pass on their best rows only


def test_weekly_user_retention(spark, folder):
    weeks = defaultdict(set)
    for r in table(folder, "shop_lines"):
        f = r["line"].split(",")
        when = event_time(f[0])
        if 8 <= len(f) <= 9 and f[7] and when:
            weeks[f[7]].add(when.date() - timedelta(days=when.weekday()))
    n = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    expected = {(c, k, m, m / n[c, 0]) for (c, k), m in n.items()}
    assert {tuple(r) for r in shop.weekly_user_retention(spark, folder).collect()} == expected


def expected_history(base, incoming):
    writes = defaultdict(dict)
    for r in incoming:
        if r["key"] is not None:
            old = writes[r["key"]].get(r["seq"])
            writes[r["key"]][r["seq"]] = r["value"] if old is None else old if r["value"] is None else max(old, r["value"])
    stored = defaultdict(list)
    for r in base:
        stored[r["key"]].append(r["value"])
    out = []
    for key in {*stored, *writes}:
        held = [(None, max((v for v in stored[key] if v is not None), default=None))] if key in stored else []
        held += sorted(writes[key].items())
        versions = [next(g) for _, g in itertools.groupby(held, key=lambda h: h[1])]
        out += [(key, k + 1, v, seq, versions[k + 1][0] if k + 1 < len(versions) else None) for k, (seq, v) in enumerate(versions)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [10_000, 3])
def test_keyed_store_history(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(history, "WRITES_AT_ONCE", at_once)
    base, incoming = table(folder, "kv_base"), table(folder, "kv_incoming")
    found = keyvalue.keyed_store_history(spark, folder)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_history([r for r in base if r["key"] is not None], incoming)
    if "odd" not in folder:
        now = {(r.key, r.value) for r in found.where("to_seq IS NULL").collect()}
        assert now == {(r.key, r.value) for r in keyvalue.kv_upsert(spark, folder).collect()}


def test_lines_of_a_word_are_gathered_before_they_move(spark):
    # made-up lines of two files, one of them without words
    lines = [(1, n, ["to", "be"] if n % 2 else ["to"]) for n in range(1, 7)] + [(2, 1, []), (2, 2, ["be"])]
    batch = pa.RecordBatch.from_pylist([dict(zip(("id", "line_no", "words"), line, strict=True)) for line in lines])
    found = [tuple(r.values()) for b in wordcount.numbers_by_word(iter([batch, batch[:0]])) for r in b.to_pylist()]
    assert sorted(found) == [(1, "be", [1, 3, 5]), (1, "to", [1, 2, 3, 4, 5, 6]), (2, "be", [2])]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        rows = spark.createDataFrame([(i, n, " ".join(w)) for i, n, w in lines], "id bigint, line_no bigint, line string")
        found = wordcount.word_lines(rows, ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == [("be", 1, 3, "1,3,5"), ("be", 2, 1, "2"), ("to", 1, 6, "1,2,3,4,5,6")]


def test_lines_of_a_word_move_once_into_ranges_of_words(spark):
    # made-up lines; an id may be missing or come twice, and a line may be empty or missing
    lines = [(i, n, f"w{n % 50} to w{n % 7}") for i in (1, 1, None) for n in range(1, 200)] + [(2, 1, ""), (2, 2, None)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        table_of_lines = spark.createDataFrame(lines, "id bigint, line_no bigint, line string")
        plan = wordcount.word_lines(table_of_lines, ["id"])._jdf.queryExecution().executedPlan().toString()
        index = words.run_word_line_index(spark, table_of_lines, ["id"], new_output_dir(spark, "word-lines"))
        files = sorted(tuple(r) for r in index.groupBy(F.input_file_name()).agg(F.min("word").alias("low"), F.max("word").alias("high")).select("low", "high").collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(word") == 1
    assert len(files) > 2 and all(high <= low for (_, high), (low, _) in itertools.pairwise(files))

    expected = defaultdict(list)
    for i, n, line in lines:
        for word in {*(line or "").split()}:
            expected[word, i].append(n)
    rows = {(r.word, r.id): (r.n_lines, r.line_nos) for r in index.collect()}
    assert rows == {key: (len(at), ",".join(map(str, sorted(at)))) for key, at in expected.items()} and index.count() == len(rows)


def test_collocations_of_few_words(spark):
    # made-up texts: none, one word, the same pair throughout
    files = spark.createDataFrame([("",), (None,), ("one",), ("so far " * 9,)], "body string")
    found = {(r["first"], r["second"]): r["n"] for r in wordcount.collocations(wordcount.word_pairs(files)).collect()}
    assert found == {("so", "far"): 9, ("far", "so"): 8}
    assert wordcount.collocations(wordcount.word_pairs(files.limit(0))).collect() == []


@pytest.mark.parametrize("at_once", [100_000, 50])
def test_erase_leaked_accounts(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(leaks, "LINES_AT_ONCE", at_once)
    lines, checks = table(folder, "dump_lines"), table(folder, "exposure_checks")
    asked = {c["check_id"]: c["value"].strip(" ").lower() for c in checks if c["field"] == "email" and (c["value"] or "").strip(" ")}
    stays, erased = defaultdict(list), Counter()
    for r in sorted(lines, key=lambda r: (r["path"], r["line_no"])):
        values = next(csv.reader([r["line"]]), [])
        email = values[1].strip(" ").lower() if len(values) > 1 else None
        if r["line"] != ",".join(FIELDS) and email in asked.values():
            erased[email] += 1
        else:
            stays[r["path"]].append(r["line"])
    out = new_output_dir(spark, "erased")
    inputs = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("dump_lines", "exposure_checks")]
    found = exposure.run_erase_leaked_accounts(spark, *inputs, out)
    assert sorted(map(tuple, found.collect())) == [(path, k + 1, line) for path in sorted(stays) for k, line in enumerate(stays[path])]
    receipts = {r.check_id: r.n_erased for r in spark.read.parquet(f"{out}/receipts").collect()}
    assert receipts == {check: erased[address] for check, address in asked.items()} and sum(erased.values()) > 0
    assert exposure.run_erase_leaked_accounts(spark, found, inputs[1], f"{out}-again").exceptAll(found).count() == 0
