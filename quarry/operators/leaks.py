"""Reports and indexes over leaked-account files, for people who warn account owners or check new passwords.

All take lines ``(path, line_no, line, landed_at)``. The first line of a file is its header, and so is any later line
that repeats it; every other line is a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.accounts import ACCOUNT_FIELDS, HEADER_LINE, parse_account
from quarry.operators.exposure import account_records

PREFIX_DIGITS = 5
LINES_AT_ONCE = 100_000


def leaked_records(lines: DataFrame) -> DataFrame:
    """The records of all files (see :func:`account_records`), each with its dataset's folder as ``database_name``."""
    return account_records(lines.where(F.col("line") != HEADER_LINE), "directory")


def leak_novelty(lines: DataFrame) -> DataFrame:
    """``(path, landed_at, n_records, n_emails, n_new, new_share)`` of each file: how many of its different emails no file
    before it held.

    Files stand in the order of landing, then of path. An email is new in the first file that holds it, so the new emails of
    all files add up to the different emails of all. Emails are compared as written.
    """
    is_record = (F.col("line_no") > 1) & (F.col("line") != HEADER_LINE)
    files = lines.groupBy("path").agg(F.min("landed_at").alias("landed_at"), F.count_if(is_record).alias("n_records"))
    held = leaked_records(lines).where("email IS NOT NULL").select("path", "email").distinct()
    held = held.join(files.select("path", "landed_at"), "path")
    first = held.groupBy("email").agg(F.min(F.struct("landed_at", "path")).alias("first"))
    n_emails = held.groupBy("path").agg(F.count(F.lit(1)).alias("n_emails"))
    n_new = first.groupBy(F.col("first.path").alias("path")).agg(F.count(F.lit(1)).alias("n_new"))
    found = files.join(n_emails, "path", "left").join(n_new, "path", "left").fillna(0, ["n_emails", "n_new"])
    return found.select("path", "landed_at", "n_records", "n_emails", "n_new", F.try_divide("n_new", "n_emails").alias("new_share"))


def exposure_notices(lines: DataFrame) -> DataFrame:
    """``(email, first_landed_at, n_datasets, datasets, leaked)`` of each leaked address, for a notice to its owner.

    Addresses are equal without outer spaces and in lower case. ``leaked`` names the other fields that leaked with the address
    in any record, never their values.
    """
    email = F.lower(F.trim("email"))
    others = [f for f in ACCOUNT_FIELDS if f != "email"]
    records = leaked_records(lines).withColumn("email", email).where("email != ''")
    found = records.groupBy("email").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.sort_array(F.collect_set("database_name")).alias("datasets"),  # as many as there are datasets, at most
        *(F.max(F.col(f).isNotNull()).alias(f) for f in others),
    )
    leaked = F.concat_ws(",", *(F.when(F.col(f), F.lit(f)) for f in others))
    return found.select(
        "email", "first_landed_at", F.size("datasets").cast("bigint").alias("n_datasets"), F.array_join("datasets", ",").alias("datasets"), leaked.alias("leaked")
    )


def password_ranges(lines: DataFrame) -> DataFrame:
    """``(prefix, suffix, n_records)``: the SHA-1 of each leaked password in upper-case hexadecimal digits, cut after five,
    and the number of records that hold it.

    Who checks a password asks for its prefix alone, and so gives away neither the password nor its hash.
    """
    digest = F.upper(F.sha1("password"))
    found = leaked_records(lines).where("password IS NOT NULL").groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n_records"))
    return found.select(F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"), F.substring("digest", PREFIX_DIGITS + 1, 40).alias("suffix"), "n_records")


def same_address(email: Column | str) -> Column:
    """An email without outer spaces and in lower case: addresses are equal if this is."""
    return F.lower(F.trim(email))


def erasure_requests(checks: DataFrame) -> DataFrame:
    """``(check_id, address)`` of the requests ``(check_id, field, value)`` that name an email."""
    return checks.where("field = 'email'").select("check_id", same_address("value").alias("address")).where("address != ''")


def addressed_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line, address)`` of every line, the first of a file too. Header lines have no address."""
    address = F.when(F.col("line") != HEADER_LINE, same_address(parse_account(F.col("line")).email))
    return lines.select("path", "line_no", "line", F.explode(F.array(address)).alias("address"))


def without_requested(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of the lines whose address nobody asked to erase, numbered anew from 1 in each file.

    Lines are numbered in stretches of a file, and then moved up by what stays of the stretches before, so that one huge file is
    the work of many tasks.
    """
    stays = addressed_lines(lines).join(requests.select("address").distinct(), "address", "left_anti")
    stays = stays.withColumn("stretch", F.floor(F.col("line_no") / LINES_AT_ONCE))
    before = Window.partitionBy("path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stays.groupBy("path", "stretch").agg(F.count(F.lit(1)).alias("n"))
    stretches = stretches.select("path", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    place = F.row_number().over(Window.partitionBy("path", "stretch").orderBy("line_no", "line"))
    numbered = stays.withColumn("place", place).join(stretches, ["path", "stretch"])
    return numbered.select("path", (F.col("place") + F.col("n_before")).alias("line_no"), "line")


def erasure_receipts(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``(check_id, n_erased)``: for each request, the number of lines with its address, 0 included."""
    held = addressed_lines(lines).groupBy("address").agg(F.count(F.lit(1)).alias("n_erased"))
    return requests.join(held, "address", "left").select("check_id", F.coalesce("n_erased", F.lit(0)).alias("n_erased"))
