"""Leaked-account exposure: records, indexes, lookups and reports.

Input is lines ``(path, line_no, line[, landed_at])`` of leaked-account CSV files. The first
line of each file is its header position and is skipped. A dataset is named from the file's
path by one of three rules (file stem, file prefix, parent folder). An index keeps, per field
(``email`` or ``password``), rows ``(value, database_name)``.

Hot values (one address can sit in a large share of all records) never reach one task as a
list of records: every per-value aggregate is partial before its shuffle, and every list that
is collected is first reduced to one entry per dataset, so its size is bounded by the number of
datasets, not of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.accounts import (
    HEADER_LINE,
    INDEX_FIELDS,
    csv_field_count,
    dataset_name,
    email_problem,
    parse_account,
)
from quarry.functions.shop import split_fields
from quarry.operators.lines import first_match_per_file
from quarry.operators.relational import top_n

FIELDS = list(INDEX_FIELDS)


def check_field(field: str) -> str:
    if field not in INDEX_FIELDS:
        raise ValueError(f"field must be one of {FIELDS}, not {field!r}")
    return field


def account_records(lines: DataFrame, naming: str = "stem") -> DataFrame:
    """One row per record: ``path, line_no, [landed_at,] <nine fields>, database_name``.

    The parsed record is emitted through a generator (``inline`` of a one-element array).
    Filters on its fields, such as ``email IS NOT NULL``, cannot be pushed below a generator, so
    each line is parsed once; pushed below a plain projection they would parse it again.
    """
    extra = [c for c in ("landed_at",) if c in lines.columns]
    body = lines.where(F.col("line_no") > 1)
    return body.select(
        "path", "line_no", *extra, F.inline(F.array(parse_account(F.col("line")))),
        dataset_name(F.col("path"), naming).alias("database_name"),
    )


def index_rows(records: DataFrame) -> DataFrame:
    """``(field, value, database_name)``: two rows per record, NULL values kept."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    return records.select(F.inline(pairs), "database_name")


def field_index(records: DataFrame, field: str) -> DataFrame:
    """``(<field>, database_name)``: one index, repeats and NULL values kept."""
    return records.select(check_field(field), "database_name")


def text_index_rows(lines: DataFrame) -> DataFrame:
    """``(field, value, database_name)`` of the positional text indexer, after ``path`` and
    ``line_no`` when the input has them.

    Every line counts, headers included; the line is split on every comma with quotes ignored;
    email is piece 1 and password piece 3 ('' when absent); datasets are named by file prefix.
    """
    parts = split_fields(F.col("line"))
    pairs = F.array(
        F.struct(F.lit("email").alias("field"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")),
        F.struct(F.lit("password").alias("field"), F.coalesce(F.get(parts, 3), F.lit("")).alias("value")),
    )
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    return lines.select(*keep, F.inline(pairs), dataset_name(F.col("path"), "prefix").alias("database_name"))


def keyed_pairs(records: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL ``(<field>, database)`` pairs, the rows of a keyed index table."""
    return records.select(F.col(check_field(field)), F.col("database_name").alias("database")).where(
        F.col(field).isNotNull()
    ).distinct()


def write_order() -> Column:
    """The order records were written in: landing time, then path, then line number."""
    return F.struct("landed_at", "path", "line_no")


def lookup(index: DataFrame, field: str, value: str) -> DataFrame:
    """``database_name`` of every index row whose value equals ``value`` exactly.

    The equality is pushed to the Parquet scan, and an index range-partitioned and sorted by
    value lets the scan skip files and row groups by their statistics.
    """
    return index.where(F.col(check_field(field)) == F.lit(value)).select("database_name")


def lookup_distinct(keyed: DataFrame, field: str, value: str) -> DataFrame:
    """Each dataset of a keyed index that holds ``value``, once."""
    return keyed.where(F.col(check_field(field)) == F.lit(value)).select(F.col("database").alias("database_name"))


def joined_names(name_col: str, count_col: str) -> Column:
    """Names sorted by code point, each repeated by its count, joined by ','.

    Applied to rows already reduced to one per name, so the collected list is bounded by the
    number of distinct names.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(name_col).alias("n"), F.col(count_col).alias("c"))))
    repeated = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["n"], e["c"].cast("int"))))
    return F.coalesce(F.array_join(repeated, ","), F.lit(""))


def exposure_report(matches: DataFrame) -> DataFrame:
    """``(exposed, n_breaches, breaches)``: one row even with no match.

    ``matches`` has one row per matching record (``database_name``); repeats count.
    """
    per_dataset = matches.groupBy("database_name").agg(F.count(F.lit(1)).alias("c"))
    return per_dataset.agg(
        (F.coalesce(F.sum("c"), F.lit(0)) > 0).alias("exposed"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_breaches"),
        joined_names("database_name", "c").alias("breaches"),
    )


def batch_check(requests: DataFrame, keyed_index: DataFrame) -> DataFrame:
    """``(check_id, valid, exposed, n_datasets, datasets)`` for a table of lookup requests.

    ``keyed_index`` is ``(field, value, database_name)`` with distinct rows. The distinct
    requested values are joined with the index first (adaptive execution broadcasts them when
    they are small), the matches are reduced to one row per value, and that result is joined
    back to every request.
    """
    valid = F.col("field").isin(*FIELDS) & F.col("value").isNotNull()
    req = requests.select("check_id", "field", "value", F.coalesce(valid, F.lit(False)).alias("valid"))
    wanted = req.where("valid").select("field", "value").distinct()
    hits = keyed_index.join(wanted, ["field", "value"])
    per_value = hits.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.array_join(F.array_sort(F.collect_list("database_name")), ",").alias("datasets"),
    )
    return _answered(req, per_value, "n_datasets", "datasets")


def _answered(requests: DataFrame, per_value: DataFrame, count: str, names: str) -> DataFrame:
    """``(check_id, valid, exposed, <count>, <names>)`` of every request. Only valid requests are joined, so the
    invalid ones and those without a value don't meet in one task."""
    found = requests.where("valid").join(per_value, ["field", "value"], "left")
    none = requests.where("not valid").select("*", F.lit(None).cast("bigint").alias(count), F.lit(None).cast("string").alias(names))
    n = F.coalesce(F.col(count), F.lit(0)).cast("bigint")
    return found.unionByName(none).select(
        "check_id", "valid", (n > 0).alias("exposed"), n.alias(count), F.coalesce(F.col(names), F.lit("")).alias(names)
    )


def report_batch(requests: DataFrame, record_index: DataFrame) -> DataFrame:
    """``(check_id, valid, exposed, n_breaches, breaches)``: the record-counting verdict for
    every request at once.

    ``record_index`` is ``(field, value, database_name)`` with one row per record (repeats
    kept). Only the distinct requested values are joined with it, and ``breaches`` lists each dataset
    once with its number of records (``name=n``), so its length is bounded by the number of datasets.
    """
    valid = F.col("field").isin(*FIELDS) & F.col("value").isNotNull()
    req = requests.select("check_id", "field", "value", F.coalesce(valid, F.lit(False)).alias("valid"))
    wanted = req.where("valid").select("field", "value").distinct()
    per_dataset = record_index.join(wanted, ["field", "value"]).groupBy("field", "value", "database_name").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_value = per_dataset.groupBy("field", "value").agg(
        F.sum("c").cast("bigint").alias("n_breaches"),
        F.array_join(F.array_sort(F.collect_list(F.struct("database_name", F.concat_ws("=", "database_name", "c").alias("s"))))["s"], ",").alias("breaches"),
    )
    return _answered(req, per_value, "n_breaches", "breaches")


def counts_by_dataset(lines: DataFrame, naming: str = "directory") -> DataFrame:
    """``(database_name, n_files, n_records, n_emails, n_passwords)`` in one pass over lines.

    Files are counted from all their lines, so a file holding only its header still counts.
    """
    is_record = F.col("line_no") > 1
    rec = F.when(is_record, parse_account(F.col("line")))
    rows = lines.select(
        dataset_name(F.col("path"), naming).alias("database_name"),
        "path",
        is_record.alias("is_record"),
        rec["email"].alias("email"),
        rec["password"].alias("password"),
    )
    return rows.groupBy("database_name").agg(
        F.countDistinct("path").alias("n_files"),
        F.count_if("is_record").alias("n_records"),
        F.countDistinct("email").alias("n_emails"),
        F.countDistinct("password").alias("n_passwords"),
    )


def most_exposed_emails(records: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, email, n_datasets, n_records)``: emails in the most datasets."""
    per_pair = records.where(F.col("email").isNotNull()).groupBy("email", "database_name").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_email = per_pair.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.sum("c").cast("bigint").alias("n_records")
    )
    order = [F.col("n_datasets").desc(), F.col("n_records").desc(), F.col("email").asc()]
    return top_n(per_email, n, order).select("rank", "email", "n_datasets", "n_records")


def common_passwords(records: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, password, n_records, n_datasets)``: passwords in the most records."""
    per_pair = records.where(F.col("password").isNotNull()).groupBy("password", "database_name").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_password = per_pair.groupBy("password").agg(
        F.sum("c").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_datasets")
    )
    order = [F.col("n_records").desc(), F.col("password").asc()]
    return top_n(per_password, n, order).select("rank", "password", "n_records", "n_datasets")


def dataset_overlap(records: DataFrame) -> DataFrame:
    """``(dataset_a, dataset_b, shared_emails)`` for each pair of datasets sharing an email.

    Emails are first reduced to their sorted set of datasets (bounded by the number of
    datasets), then emails with the same set are counted together. Pairs are generated once
    per distinct set, weighted by its count, and summed; no per-email pairs or self-join.
    """
    sets = (
        records.where(F.col("email").isNotNull())
        .select("email", "database_name")
        .distinct()
        .groupBy("email")
        .agg(F.array_sort(F.collect_list("database_name")).alias("ds"))
        .where(F.size("ds") >= 2)
    )
    signatures = sets.groupBy("ds").agg(F.count(F.lit(1)).alias("c"))
    ds = F.col("ds")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(ds) - 1),
            lambda i: F.transform(
                F.slice(ds, i + 1, F.size(ds)),
                lambda b: F.struct(F.element_at(ds, i).alias("a"), b.alias("b")),
            ),
        )
    )
    exploded = signatures.select(F.explode(pairs).alias("p"), "c")
    return exploded.groupBy(F.col("p.a").alias("dataset_a"), F.col("p.b").alias("dataset_b")).agg(
        F.sum("c").cast("bigint").alias("shared_emails")
    )


def landing_timeline(lines: DataFrame, naming: str = "directory") -> DataFrame:
    """``(landed_day, database_name, n_files, n_records)``: leaked files and records per UTC
    landing day and dataset, from line positions alone (no parsing)."""
    # the landing time as UTC wall-clock, whatever the session time zone
    utc = F.to_utc_timestamp(F.col("landed_at"), F.current_timezone())
    rows = lines.select(
        F.to_date(utc).alias("landed_day"),
        dataset_name(F.col("path"), naming).alias("database_name"),
        "path",
        (F.col("line_no") > 1).alias("is_record"),
    )
    return rows.groupBy("landed_day", "database_name").agg(
        F.countDistinct("path").alias("n_files"), F.count_if("is_record").alias("n_records")
    )


def exposed_domains(records: DataFrame) -> DataFrame:
    """``(domain, database_name, n_records, n_emails)``: records and distinct emails per
    lower-cased email domain (the text after the last '@', spaces around the email ignored) and
    dataset. Emails without an '@' or with nothing after it are left out."""
    email = F.trim(F.col("email"))
    domain = F.lower(F.substring_index(email, "@", -1))
    rows = records.select(
        F.when(email.contains("@") & (domain != ""), domain).alias("domain"), "database_name", "email"
    )
    grouped = rows.groupBy("domain", "database_name").agg(
        F.count("domain").alias("n_records"), F.countDistinct("email").alias("n_emails")
    )
    return grouped.where(F.col("n_records") > 0)


def password_reuse(records: DataFrame, min_datasets: int = 2) -> DataFrame:
    """``(email, password, n_datasets, n_records)``: an email and password found together in
    at least ``min_datasets`` datasets, the pairs most useful to credential stuffing. Header
    lines repeated inside a file are left out."""
    is_header = (F.col("email") == "email") & (F.col("password") == "password")
    pairs = records.where(F.col("email").isNotNull() & F.col("password").isNotNull() & ~is_header)
    per_dataset = pairs.groupBy("email", "password", "database_name").agg(F.count(F.lit(1)).alias("c"))
    per_pair = per_dataset.groupBy("email", "password").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.sum("c").cast("bigint").alias("n_records")
    )
    return per_pair.where(F.col("n_datasets") >= min_datasets)


DUMP_REASONS = ["header_repeat", "field_count", "empty_email", "bad_email"]


def dump_line_quarantine(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line, reason)`` for each malformed record line; the first failing
    check wins. Line 1 of each file is the header position and is never reported."""
    rec = parse_account(F.col("line"))
    reason = (
        F.when(F.col("line") == HEADER_LINE, F.lit("header_repeat"))
        .when(csv_field_count(F.col("line")) != 9, F.lit("field_count"))
        .otherwise(email_problem(rec["email"]))
    )
    body = lines.where(F.col("line_no") > 1)
    return body.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def search_first_match(lines: DataFrame, needle: str) -> DataFrame:
    """For each file, its first raw line containing ``needle``; an empty needle is an error."""
    return first_match_per_file(lines, needle)
