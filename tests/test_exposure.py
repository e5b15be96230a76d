"""Exposure indexes and lookups on hand-built edge rows and on sf0.01."""

from __future__ import annotations

import csv

import pyarrow.parquet as pq
import pytest
from tables import duck_rows, rows_of
from pyspark.sql import functions as F

from quarry.operators import exposure as ops
from quarry.plans import exposure

HEADER = "name,email,phone,password,card_number,address,city,postal_code,country"


@pytest.fixture()
def edge_lines(spark):
    # made-up leaked-account files: two datasets, ann in both, a quoted name, a short record
    rows = [
        ("leaks/alpha/alpha.csv", 1, HEADER, 1),
        ("leaks/alpha/alpha.csv", 2, "Ann,ann@example.test,1,pw1,c,a,c,p,ZZ", 1),
        ("leaks/alpha/alpha.csv", 3, '"Doe, Ann",ann@example.test,1,pw2,c,"1 St, Flat",c,p,ZZ', 1),
        ("leaks/beta.v2/beta.v2.csv", 1, "Jo,joann@example.test,1,pw1,c,a,c,p,ZZ", 2),
        ("leaks/beta.v2/beta.v2.csv", 2, "Ann,ann@example.test,1,pw3,c,a,c,p,ZZ", 2),
        ("leaks/beta.v2/beta.v2.csv", 3, "Cut,,1", 2),
    ]
    return spark.createDataFrame(rows, "path string, line_no long, line string, landed_at long").selectExpr(
        "path", "line_no", "line", "timestamp_seconds(landed_at) AS landed_at"
    )


def test_three_lookups_and_report(spark, edge_lines, tmp_dir):
    index = exposure.run_build_exposure_index(spark, edge_lines, f"{tmp_dir}/parquet")
    assert sorted(r.database_name for r in exposure.find_in_index(spark, f"{tmp_dir}/parquet", "email", "ann@example.test").collect()) == ["alpha", "alpha", "beta.v2"]
    assert exposure.find_in_index(spark, f"{tmp_dir}/parquet", "email", "ANN@example.test").count() == 0
    keyed = exposure.run_build_exposure_index_keyed(spark, edge_lines, f"{tmp_dir}/keyed")
    assert sorted(r.database_name for r in keyed.where("field = 'email' AND value = 'ann@example.test'").collect()) == ["alpha", "beta.v2"]
    cells = exposure.run_build_exposure_cells(spark, edge_lines, f"{tmp_dir}/cells")
    assert [r.value for r in cells.where("table_name = 'emails' AND row_key = 'ann@example.test'").collect()] == ["beta.v2"]
    report = ops.exposure_report(ops.lookup(spark.read.parquet(f"{tmp_dir}/parquet/emails"), "email", "ann@example.test")).first()
    assert (report.exposed, report.n_breaches, report.breaches) == (True, 3, "alpha,alpha,beta.v2")
    none = ops.exposure_report(ops.lookup(spark.read.parquet(f"{tmp_dir}/parquet/emails"), "email", "nobody")).first()
    assert (none.exposed, none.n_breaches, none.breaches) == (False, 0, "")
    assert index.where("value IS NULL").count() == 2  # the cut record has no email and no password


def test_first_line_is_skipped_whatever_it_holds(spark, edge_lines):
    recs = ops.account_records(edge_lines, "stem").collect()
    assert sorted((r.path, r.line_no) for r in recs) == sorted(
        [("leaks/alpha/alpha.csv", 2), ("leaks/alpha/alpha.csv", 3), ("leaks/beta.v2/beta.v2.csv", 2), ("leaks/beta.v2/beta.v2.csv", 3)]
    )
    q = {(r.line_no, r.reason) for r in ops.dump_line_quarantine(edge_lines).collect()}
    assert q == {(3, "field_count")}


def test_search_rejects_an_empty_needle(spark, sf001):
    with pytest.raises(ValueError):
        exposure.search_dumps_first_match(spark, sf001, "")


@pytest.mark.parametrize("name", ["search_dumps_first_match", "lookup_exposure_text"])
def test_against_reference_sql(spark, sf001, name):
    assert rows_of(getattr(exposure, name)(spark, sf001)) == duck_rows(sf001, getattr(exposure, name.upper() + "_SQL"))


def _records(sf001):
    dl = pq.read_table(f"{sf001}/dump_lines.parquet").to_pandas()
    names = HEADER.split(",")
    out = []
    for path, no, line in zip(dl.path, dl.line_no, dl.line):
        if no == 1:
            continue
        row = (next(csv.reader([line])) if line else []) + [""] * 9
        out.append({**{f: (v or None) for f, v in zip(names, row[:9])}, "folder": path.split("/")[-2], "stem": path.split("/")[-1].rsplit(".", 1)[0]})
    return out


def test_indexes_and_reports_match_brute_force(spark, sf001):
    recs = _records(sf001)
    idx = sorted(((f, r[f], r["stem"]) for r in recs for f in ("email", "password")), key=repr)
    assert rows_of(exposure.build_exposure_index(spark, sf001)) == idx
    assert rows_of(exposure.build_exposure_index_csv(spark, sf001)) == idx
    keyed = sorted({(f, r[f], r["folder"]) for r in recs for f in ("email", "password") if r[f] is not None}, key=repr)
    assert rows_of(exposure.build_exposure_index_keyed(spark, sf001)) == keyed
    lookups = sorted(r["stem"] for r in recs if r["email"] == exposure.DEFAULT_VALUE)
    assert sorted(r.database_name for r in exposure.lookup_exposure(spark, sf001).collect()) == lookups
    shared = {}
    for r in recs:
        if r["email"] is not None:
            shared.setdefault(r["email"], set()).add(r["folder"])
    pairs = {}
    for ds in shared.values():
        s = sorted(ds)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] = pairs.get((s[i], s[j]), 0) + 1
    assert {(r.dataset_a, r.dataset_b): r.shared_emails for r in exposure.dataset_overlap(spark, sf001).collect()} == pairs


def test_password_reuse_and_timeline(spark, sf001, edge_lines):
    recs = _records(sf001)
    seen: dict = {}
    for r in recs:
        if r["email"] is not None and r["password"] is not None:
            s, n = seen.get((r["email"], r["password"]), (set(), 0))
            seen[(r["email"], r["password"])] = (s | {r["folder"]}, n + 1)
    assert seen.pop(("email", "password"))  # header lines repeated inside files
    expected = {k: (len(s), n) for k, (s, n) in seen.items() if len(s) >= 2}
    got = {(r.email, r.password): (r.n_datasets, r.n_records) for r in exposure.password_reuse(spark, sf001).collect()}
    assert got == expected
    timeline = {(str(r.landed_day), r.database_name): (r.n_files, r.n_records) for r in ops.landing_timeline(edge_lines).collect()}
    assert timeline == {("1970-01-01", "alpha"): (1, 2), ("1970-01-01", "beta.v2"): (1, 2)}


def test_lookup_recovers_from_a_cut_short_index_build(spark, edge_lines, tmp_dir):
    import os

    from quarry.plans.common import derived_dir

    data_dir = f"{tmp_dir}/tables"
    edge_lines.write.parquet(f"{data_dir}/dump_lines.parquet")
    stable = derived_dir(spark, data_dir, "dump_lines", "exposure_keyed")
    # a build that stopped after leaving part of the emails table behind
    os.makedirs(f"{stable.removeprefix('file:')}/emails", exist_ok=True)
    with open(f"{stable.removeprefix('file:')}/emails/part-00000.parquet", "w") as f:
        f.write("partial")
    got = sorted(r.database_name for r in exposure.lookup_exposure_distinct(spark, data_dir, "email", "ann@example.test").collect())
    assert got == ["alpha", "beta.v2"]
    assert exposure.keyed_index_dir(spark, data_dir) != stable


def test_report_batch_matches_brute_force(spark, sf001):
    recs = _records(sf001)
    by_value: dict = {}
    for r in recs:
        for f in ("email", "password"):
            if r[f] is not None:
                by_value.setdefault((f, r[f]), []).append(r["stem"])
    checks = pq.read_table(f"{sf001}/exposure_checks.parquet").to_pandas()
    expected = {}
    for cid, f, v in zip(checks.check_id, checks.field, checks.value):
        valid = f in ("email", "password") and v is not None
        names = sorted(by_value.get((f, v), [])) if valid else []
        expected[cid] = (valid, len(names) > 0, len(names), ",".join(f"{n}={names.count(n)}" for n in sorted(set(names))))
    got = {r.check_id: (r.valid, r.exposed, r.n_breaches, r.breaches) for r in exposure.exposure_report_batch(spark, sf001).collect()}
    assert got == expected


def test_index_from_files_equals_index_from_lines(spark, edge_lines, tmp_dir):
    import os

    for r in edge_lines.orderBy("path", "line_no").collect():
        target = f"{tmp_dir}/files/{r.path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "a", encoding="utf-8", newline="") as f:
            f.write(r.line + "\n")
    from_lines = exposure.run_build_exposure_index(spark, edge_lines, f"{tmp_dir}/a")
    from_files = exposure.run_build_exposure_index_from_files(spark, f"{tmp_dir}/files/leaks", f"{tmp_dir}/b")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)


def test_exposed_domains_matches_brute_force(spark, sf001):
    expected: dict = {}
    for r in _records(sf001):
        email = (r["email"] or "").strip(" ")
        if "@" not in email or email.rsplit("@", 1)[1] == "":
            continue
        key = (email.rsplit("@", 1)[1].lower(), r["folder"])
        n, emails = expected.get(key, (0, set()))
        expected[key] = (n + 1, emails | {r["email"]})
    got = {(r.domain, r.database_name): (r.n_records, r.n_emails) for r in exposure.exposed_domains(spark, sf001).collect()}
    assert got == {k: (n, len(e)) for k, (n, e) in expected.items()}


def test_remaining_exposure_jobs_match_brute_force(spark, sf001):
    import collections

    dl = pq.read_table(f"{sf001}/dump_lines.parquet").to_pandas().sort_values(["path", "line_no"])
    names = HEADER.split(",")
    recs = []
    for path, no, line, landed in zip(dl.path, dl.line_no, dl.line, dl.landed_at):
        if no == 1:
            continue
        row = (next(csv.reader([line])) if line else []) + [""] * 9
        fields = {f: (v or None) for f, v in zip(names, row[:9])}
        recs.append({**fields, "path": path, "line_no": no, "landed": landed,
                     "stem": path.split("/")[-1].rsplit(".", 1)[0], "folder": path.split("/")[-2]})

    def same(df, expected):
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)

    last = {}
    for r in sorted(recs, key=lambda r: (r["landed"], r["path"], r["line_no"])):
        for f, t in (("email", "emails"), ("password", "passwords")):
            if r[f] is not None:
                last[(t, r[f])] = r["stem"]
    same(exposure.build_exposure_cells(spark, sf001), [(t, k, "data", "database", v) for (t, k), v in last.items()])
    same(exposure.wide_column_to_rows(spark, sf001), [(k, v) for (t, k), v in last.items() if t == "emails"])
    value = exposure.DEFAULT_VALUE
    same(exposure.lookup_exposure_latest(spark, sf001), [(last[("emails", value)],)] if ("emails", value) in last else [])
    text = []
    for path, line in zip(dl.path, dl.line):
        p, prefix = line.split(","), path.split("/")[-1].split(".")[0]
        text += [("email", p[1] if len(p) > 1 else "", prefix), ("password", p[3] if len(p) > 3 else "", prefix)]
    same(exposure.build_exposure_index_text(spark, sf001), text)
    same(exposure.union_tagged_datasets(spark, sf001), [tuple(r[f] for f in names) + (r["folder"],) for r in recs])
    matches = sorted(r["stem"] for r in recs if r["email"] == value)
    same(exposure.exposure_report(spark, sf001), [(len(matches) > 0, len(matches), ",".join(matches))])

    keyed = collections.defaultdict(set)
    for r in recs:
        for f in ("email", "password"):
            if r[f] is not None:
                keyed[(f, r[f])].add(r["folder"])
    checks = pq.read_table(f"{sf001}/exposure_checks.parquet").to_pandas()
    batch = []
    for cid, f, v in zip(checks.check_id, checks.field, checks.value):
        valid = f in ("email", "password") and v is not None
        ds = sorted(keyed.get((f, v), ())) if valid else []
        batch.append((cid, valid, len(ds) > 0, len(ds), ",".join(ds)))
    same(exposure.exposure_batch_check(spark, sf001), batch)

    per = collections.defaultdict(lambda: [set(), 0, set(), set()])
    for path in set(dl.path):
        per[path.split("/")[-2]][0].add(path)
    emails = collections.defaultdict(lambda: [set(), 0])
    passwords = collections.defaultdict(lambda: [set(), 0])
    for r in recs:
        d = per[r["folder"]]
        d[1] += 1
        if r["email"] is not None:
            d[2].add(r["email"])
            emails[r["email"]][0].add(r["folder"])
            emails[r["email"]][1] += 1
        if r["password"] is not None:
            d[3].add(r["password"])
            passwords[r["password"]][0].add(r["folder"])
            passwords[r["password"]][1] += 1
    same(exposure.exposure_counts_by_dataset(spark, sf001), [(k, len(a), n, len(e), len(p)) for k, (a, n, e, p) in per.items()])
    top = sorted(emails.items(), key=lambda kv: (-len(kv[1][0]), -kv[1][1], kv[0].encode()))[:100]
    same(exposure.most_exposed_emails(spark, sf001), [(i + 1, k, len(s), n) for i, (k, (s, n)) in enumerate(top)])
    top = sorted(passwords.items(), key=lambda kv: (-kv[1][1], kv[0].encode()))[:100]
    same(exposure.common_passwords(spark, sf001), [(i + 1, k, n, len(s)) for i, (k, (s, n)) in enumerate(top)])

    def reason(line):
        if line == HEADER:
            return "header_repeat"
        row = next(csv.reader([line])) if line else [""]
        if len(row) != 9:
            return "field_count"
        e = row[1].strip(" ")
        if e == "":
            return "empty_email"
        if e.count("@") != 1 or e.startswith("@") or e.endswith("@"):
            return "bad_email"
        return None

    same(exposure.dump_line_quarantine(spark, sf001),
         [(p, n, reason(x)) for p, n, x in zip(dl.path, dl.line_no, dl.line) if n > 1 and reason(x)])


def test_lookups_follow_a_replaced_table(spark, edge_lines, tmp_dir):
    data_dir = f"{tmp_dir}/tables"
    edge_lines.write.parquet(f"{data_dir}/dump_lines.parquet")
    find = lambda value: exposure.lookup_exposure(spark, data_dir, "email", value).count()
    assert find("ann@example.test") > 0 and find("new@example.test") == 0
    changed = edge_lines.withColumn("line", F.replace("line", F.lit("ann@"), F.lit("new@"))).checkpoint()
    changed.write.mode("overwrite").parquet(f"{data_dir}/dump_lines.parquet")
    assert find("ann@example.test") == 0 and find("new@example.test") > 0


def test_text_lookup_matches_the_whole_value(spark, tmp_dir):
    spark.createDataFrame([("a@x\ty\tset1",), ("a@x\tset2",)], "value string").write.text(f"{tmp_dir}/index")
    found = lambda value: [r.database_name for r in exposure.find_in_text_index(spark, f"{tmp_dir}/index", value).collect()]
    assert found("a@x") == ["set2"] and found("a@x\ty") == ["set1"]
