"""Leaked-account exposure jobs, runnable over a folder holding ``dump_lines.parquet``.

``dump_lines`` holds the leaked-account CSV files as rows ``(path, line_no, line, landed_at)``,
the shape :func:`quarry.sources.files.scan_lines` gives for files on disk. Index builders write
both indexes (emails and passwords) under an output folder and return them read back as
``(field, value, database_name)``. Lookups read an index that an earlier build wrote; the
``(spark, data_dir)`` forms build it once per input folder under the shared work folder.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.accounts import ACCOUNT_FIELDS, INDEX_FIELDS
from quarry.operators import exposure as ops
from quarry.operators import leaks
from quarry.plans.common import derived_dir, is_complete, read_table, written
from quarry.session import new_output_dir
from quarry.sinks.keyed import CELL_COLUMNS, last_write_per_cell, sink_upsert_set, to_cells
from quarry.sinks.tables import CSV_READ_OPTIONS, sink_compacted
from quarry.sinks.text import read_text_tsv, sink_text_tsv
from quarry.sources.delimited import scan_account_files
from quarry.sources.keyed import cells_to_rows

DUMP_TABLE = "dump_lines"
DEFAULT_VALUE = "admin@mailbox.test"
INDEX_FILES = 4

SEARCH_DUMPS_FIRST_MATCH_SQL = f"""
SELECT path, min(line_no) AS line_no, arg_min(line, line_no) AS line
FROM dump_lines WHERE contains(line, '{DEFAULT_VALUE}')
GROUP BY path
"""

LOOKUP_EXPOSURE_TEXT_SQL = f"""
SELECT value, database_name FROM (
  SELECT coalesce(string_split(line, ',')[2], '') AS value,
         split_part(string_split(path, '/')[-1], '.', 1) AS database_name
  FROM dump_lines)
WHERE value = '{DEFAULT_VALUE}'
"""

DATASET_LANDING_TIMELINE_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, string_split(path, '/')[-2] AS database_name,
       CAST(COUNT(DISTINCT path) AS BIGINT) AS n_files, CAST(count_if(line_no > 1) AS BIGINT) AS n_records
FROM dump_lines
GROUP BY 1, 2
"""


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DUMP_TABLE)


def _index_folder(field: str) -> str:
    return INDEX_FIELDS[ops.check_field(field)]


# ---------------------------------------------------------------------------------------------
# Index builders


def run_build_exposure_index(
    spark: SparkSession, lines: DataFrame, out_dir: str, fmt: str = "parquet", n_files: int = INDEX_FILES,
    naming: str = "stem",
) -> DataFrame:
    """Write ``out_dir/emails`` and ``out_dir/passwords`` as ``(<field>, database_name)``.

    Each index is range-partitioned on its value into at most ``n_files`` files and sorted
    inside them, so lookups skip whole files and row groups. The input is parsed once, into a table of
    three columns from which each index reads its own.
    """
    records = written(spark, ops.account_records(lines, naming).select(*INDEX_FIELDS, "database_name"), "account-fields")
    for field, folder in INDEX_FIELDS.items():
        sink_compacted(
            ops.field_index(records, field), f"{out_dir}/{folder}", n_files, fmt=fmt, sort_by=[field, "database_name"]
        )
    return read_index(spark, out_dir, fmt)


def run_build_exposure_index_from_files(
    spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet", n_files: int = INDEX_FILES,
    naming: str = "stem", pattern: str = "*/*.csv",
) -> DataFrame:
    """The email and password indexes built straight from leaked CSV files under ``root``.

    The CSV reader splits large files over tasks (no line numbers are needed for an index), and
    each index is written as in :func:`run_build_exposure_index`.
    """
    records = scan_account_files(spark, root, pattern, naming).select(*INDEX_FIELDS, "database_name")
    for field, folder in INDEX_FIELDS.items():
        sink_compacted(
            ops.field_index(records, field), f"{out_dir}/{folder}", n_files, fmt=fmt, sort_by=[field, "database_name"]
        )
    return read_index(spark, out_dir, fmt)


def read_index(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Both indexes of a build as ``(field, value, database_name)``."""
    parts = []
    for field, folder in INDEX_FIELDS.items():
        if fmt == "csv":
            df = spark.read.schema(f"{field} STRING, database_name STRING").options(**CSV_READ_OPTIONS).csv(f"{out_dir}/{folder}")
        else:
            df = spark.read.parquet(f"{out_dir}/{folder}")
        parts.append(df.select(F.lit(field).alias("field"), F.col(field).alias("value"), "database_name"))
    return parts[0].unionByName(parts[1])


def build_exposure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and password indexes as Parquet, datasets named by file stem."""
    return run_build_exposure_index(spark, dump_lines(spark, data_dir), new_output_dir(spark, "exposure_index"))


def build_exposure_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same indexes as headerless CSV folders."""
    return run_build_exposure_index(spark, dump_lines(spark, data_dir), new_output_dir(spark, "exposure_index_csv"), fmt="csv")


def run_build_exposure_index_keyed(
    spark: SparkSession, lines: DataFrame, out_dir: str, existing_dir: str | None = None, n_files: int | None = None
) -> DataFrame:
    """Upsert distinct ``(value, database)`` pairs into keyed tables ``emails(email, database)``
    and ``passwords(password, database)`` written to ``out_dir``; datasets are named by folder.

    With ``existing_dir`` the pairs are merged into those tables; inserting the same input again
    changes nothing. NULL values are left out, since a key cannot be NULL.
    """
    records = written(spark, ops.account_records(lines, "directory").select(*INDEX_FIELDS, "database_name"), "account-fields")
    for field, folder in INDEX_FIELDS.items():
        base = spark.read.parquet(f"{existing_dir}/{folder}") if existing_dir else None
        sink_upsert_set(base, ops.keyed_pairs(records, field), [field, "database"], f"{out_dir}/{folder}", n_files)
    return read_keyed_index(spark, out_dir)


def read_keyed_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both keyed tables as ``(field, value, database_name)``."""
    parts = [
        spark.read.parquet(f"{out_dir}/{folder}").select(
            F.lit(field).alias("field"), F.col(field).alias("value"), F.col("database").alias("database_name")
        )
        for field, folder in INDEX_FIELDS.items()
    ]
    return parts[0].unionByName(parts[1])


def build_exposure_index_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed email and password tables of distinct pairs, datasets named by folder."""
    return run_build_exposure_index_keyed(spark, dump_lines(spark, data_dir), new_output_dir(spark, "exposure_keyed"))


def run_build_exposure_index_text(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Positional text indexer: ``value<TAB>dataset`` lines sorted by value, emails and
    passwords in separate folders. Header lines are indexed like any other line."""
    rows = written(spark, ops.text_index_rows(lines.select("path", "line_no", "line")), "text-index-rows", by="field")
    for field, folder in INDEX_FIELDS.items():
        # the dataset and line position break ties, so the range partitioner can spread a value
        # held by a large share of all lines over several sort tasks
        one = rows.where(F.col("field") == field).orderBy("value", "database_name", "path", "line_no")
        sink_text_tsv(one.select("value", "database_name"), "value", "database_name", f"{out_dir}/{folder}")
    return read_text_index(spark, out_dir)


def read_text_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both text indexes as ``(field, value, database_name)``."""
    parts = [
        read_text_tsv(spark, f"{out_dir}/{folder}", "value", "database_name").select(
            F.lit(field).alias("field"), "value", "database_name"
        )
        for field, folder in INDEX_FIELDS.items()
    ]
    return parts[0].unionByName(parts[1])


def build_exposure_index_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text indexes of every line, datasets named by file-name prefix."""
    return run_build_exposure_index_text(spark, dump_lines(spark, data_dir), new_output_dir(spark, "exposure_text"))


def run_build_exposure_cells(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Wide-column indexes: per value, cell ``data:database`` holds the dataset of the
    last-written record (write order: landing time, path, line number)."""
    records = ops.account_records(lines, "stem").withColumn("_order", ops.write_order())
    for field, folder in INDEX_FIELDS.items():
        cells = to_cells(records, field, {"database_name": ("data", "database")}, seq="_order")
        last_write_per_cell(cells).write.mode("errorifexists").parquet(f"{out_dir}/{folder}")
    return read_cells(spark, out_dir)


def read_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both cell tables as ``(table_name, row_key, family, qualifier, value)``."""
    parts = [
        spark.read.parquet(f"{out_dir}/{folder}").select(F.lit(folder).alias("table_name"), *CELL_COLUMNS)
        for folder in INDEX_FIELDS.values()
    ]
    return parts[0].unionByName(parts[1])


def build_exposure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and password indexes in a wide-column layout."""
    return run_build_exposure_cells(spark, dump_lines(spark, data_dir), new_output_dir(spark, "exposure_cells"))


# ---------------------------------------------------------------------------------------------
# Indexes kept per input folder, for the lookups


# Finished index folders, by application and the folder they belong in.
_BUILT: dict[tuple[str, str], str] = {}


def _derived_index(spark: SparkSession, data_dir: str, name: str, build) -> str:
    """Folder of an index derived from ``data_dir``, built once per application and state of its input.

    The index goes to a stable folder under the work root; if an earlier build there was cut
    short and left part of its output, the index is built again in a fresh folder instead.
    """
    location = derived_dir(spark, data_dir, DUMP_TABLE, name)
    key = (spark.sparkContext.applicationId, location)
    if key in _BUILT:
        return _BUILT[key]
    if not all(is_complete(spark, f"{location}/{folder}") for folder in INDEX_FIELDS.values()):
        try:
            build(spark, dump_lines(spark, data_dir), location)
        except AnalysisException:
            location = new_output_dir(spark, name)
            build(spark, dump_lines(spark, data_dir), location)
    _BUILT[key] = location
    return location


def parquet_index_dir(spark: SparkSession, data_dir: str) -> str:
    """The Parquet email and password indexes of an input folder."""
    return _derived_index(spark, data_dir, "exposure_index", run_build_exposure_index)


def keyed_index_dir(spark: SparkSession, data_dir: str) -> str:
    """The keyed email and password tables of an input folder."""
    return _derived_index(spark, data_dir, "exposure_keyed", run_build_exposure_index_keyed)


def cells_dir(spark: SparkSession, data_dir: str) -> str:
    """The wide-column email and password cells of an input folder."""
    return _derived_index(spark, data_dir, "exposure_cells", run_build_exposure_cells)


def text_index_dir(spark: SparkSession, data_dir: str) -> str:
    """The text email and password indexes of an input folder."""
    return _derived_index(spark, data_dir, "exposure_text", run_build_exposure_index_text)


# ---------------------------------------------------------------------------------------------
# Lookups and reports


def find_in_index(spark: SparkSession, index_dir: str, field: str, value: str) -> DataFrame:
    """Datasets of every record whose field equals the value; reads only that field's index."""
    index = spark.read.parquet(f"{index_dir}/{_index_folder(field)}")
    return ops.lookup(index, field, value)


def lookup_exposure(spark: SparkSession, data_dir: str, field: str = "email", value: str = DEFAULT_VALUE) -> DataFrame:
    """The dataset of every record holding the value, from the Parquet index."""
    return find_in_index(spark, parquet_index_dir(spark, data_dir), field, value)


def lookup_exposure_distinct(spark: SparkSession, data_dir: str, field: str = "email", value: str = DEFAULT_VALUE) -> DataFrame:
    """Each dataset folder holding the value once, from the keyed index."""
    keyed = spark.read.parquet(f"{keyed_index_dir(spark, data_dir)}/{_index_folder(field)}")
    return ops.lookup_distinct(keyed, field, value)


def lookup_exposure_latest(spark: SparkSession, data_dir: str, field: str = "email", value: str = DEFAULT_VALUE) -> DataFrame:
    """The dataset written last for the value, from the wide-column index."""
    ops.check_field(field)
    cells = spark.read.parquet(f"{cells_dir(spark, data_dir)}/{_index_folder(field)}")
    rows = cells_to_rows(cells.where(F.col("row_key") == F.lit(value)), field, {("data", "database"): ("database_name", "string")})
    return rows.select("database_name")


def find_in_text_index(
    spark: SparkSession, index_dir: str, value: str, sep: str = "\t", value_pos: int = 0, dataset_pos: int = 1
) -> DataFrame:
    """Exact-match search over text index lines; separator and positions are arguments.

    In the layout that the indexer writes, value first and dataset last, the last separator divides the
    two, since a value may hold separators itself.
    """
    lines = spark.read.text(index_dir)
    if (value_pos, dataset_pos) == (0, 1):
        dataset = F.substring_index("value", sep, -1)
        held = F.col("value") == F.concat(F.lit(value + sep), dataset)
        return lines.where(held).select(F.lit(value).alias("value"), dataset.alias("database_name"))
    parts = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    rows = lines.select(
        F.coalesce(F.get(parts, value_pos), F.lit("")).alias("value"),
        F.coalesce(F.get(parts, dataset_pos), F.lit("")).alias("database_name"),
    )
    return rows.where(F.col("value") == F.lit(value))


def lookup_exposure_text(
    spark: SparkSession, data_dir: str, value: str = DEFAULT_VALUE, sep: str = "\t", value_pos: int = 0, dataset_pos: int = 1
) -> DataFrame:
    """Exact-match search of the email text index."""
    index_dir = f"{text_index_dir(spark, data_dir)}/{INDEX_FIELDS['email']}"
    return find_in_text_index(spark, index_dir, value, sep, value_pos, dataset_pos)


def exposure_report(spark: SparkSession, data_dir: str, field: str = "email", value: str = DEFAULT_VALUE) -> DataFrame:
    """Verdict for one value: exposed or not, in how many breaches, and which."""
    return ops.exposure_report(lookup_exposure(spark, data_dir, field, value))


def search_dumps_first_match(spark: SparkSession, data_dir: str, needle: str = DEFAULT_VALUE) -> DataFrame:
    """For each leaked-account file, its first raw line containing the needle."""
    if needle is None or needle == "":
        raise ValueError("the search string must not be empty")
    return ops.search_first_match(dump_lines(spark, data_dir), needle)


def exposure_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every row of ``exposure_checks`` at once from the keyed index."""
    requests = read_table(spark, data_dir, "exposure_checks")
    return ops.batch_check(requests, read_keyed_index(spark, keyed_index_dir(spark, data_dir)))


def exposure_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure verdict (records, not datasets) for every row of ``exposure_checks``."""
    requests = read_table(spark, data_dir, "exposure_checks")
    return ops.report_batch(requests, read_index(spark, parquet_index_dir(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Whole-corpus reports


def union_tagged_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of all datasets, each labelled with its dataset folder."""
    records = ops.account_records(dump_lines(spark, data_dir), "directory")
    return records.select(*ACCOUNT_FIELDS, "database_name")


def wide_column_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email cells read back into ``(email, database_name)`` rows through a column mapping."""
    cells = spark.read.parquet(f"{cells_dir(spark, data_dir)}/{INDEX_FIELDS['email']}")
    return cells_to_rows(cells, "email", {("data", "database"): ("database_name", "string")})


def run_dump_line_quarantine(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write malformed record lines with their reason to ``out_dir``; return them read back."""
    ops.dump_line_quarantine(lines).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("path", "line_no", "reason")


def dump_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of malformed leaked-account records."""
    return run_dump_line_quarantine(spark, dump_lines(spark, data_dir), new_output_dir(spark, "dump_line_quarantine"))


def exposure_counts_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, records, distinct emails and distinct passwords per dataset folder."""
    return ops.counts_by_dataset(dump_lines(spark, data_dir), "directory")


def most_exposed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 emails found in the most datasets."""
    return ops.most_exposed_emails(ops.account_records(dump_lines(spark, data_dir), "directory"))


def common_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 passwords in the most records."""
    return ops.common_passwords(ops.account_records(dump_lines(spark, data_dir), "directory"))


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shared emails for each pair of datasets."""
    return ops.dataset_overlap(ops.account_records(dump_lines(spark, data_dir), "directory"))


def dataset_landing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked files and records per landing day and dataset folder."""
    return ops.landing_timeline(dump_lines(spark, data_dir), "directory")


def exposed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct emails per email domain and dataset folder."""
    return ops.exposed_domains(ops.account_records(dump_lines(spark, data_dir), "directory"))


def password_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and password pairs found together in two or more dataset folders."""
    return ops.password_reuse(ops.account_records(dump_lines(spark, data_dir), "directory"))


# ---------------------------------------------------------------------------------------------
# Reports for account owners and new passwords


def leak_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each leaked file, how many of its emails no earlier file held."""
    return leaks.leak_novelty(dump_lines(spark, data_dir))


def exposure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice per leaked address: since when, in which datasets, and which other fields leaked."""
    return leaks.exposure_notices(dump_lines(spark, data_dir))


def run_password_range_index(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the hashes of leaked passwords so that each prefix stands in one file, sorted; return them read back."""
    ranges = leaks.password_ranges(lines).repartitionByRange("prefix").sortWithinPartitions("prefix", "suffix")
    ranges.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(out_dir)
    return spark.read.parquet(out_dir)


def password_range_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked passwords by the first digits of their hash, with the number of records that hold each."""
    return run_password_range_index(spark, dump_lines(spark, data_dir), new_output_dir(spark, "password_range_index"))


def times_leaked(index: DataFrame, password: str) -> int:
    """How many leaked records hold a password. Only its prefix reaches the index; the suffix is compared with what comes back."""
    digest = hashlib.sha1(password.encode()).hexdigest().upper()
    found = index.where(F.col("prefix") == digest[: leaks.PREFIX_DIGITS]).select("suffix", "n_records")
    return {r.suffix: r.n_records for r in found.collect()}.get(digest[leaks.PREFIX_DIGITS :], 0)


def run_erase_leaked_accounts(spark: SparkSession, lines: DataFrame, checks: DataFrame, out_dir: str) -> DataFrame:
    """Write the lines that stay to ``out_dir/lines``, one folder per old path, and a receipt per request to ``out_dir/receipts``.

    Returns the lines read back. The input isn't changed: whoever keeps it replaces it once the receipts are there.
    """
    requests = leaks.erasure_requests(checks)
    stays = leaks.without_requested(lines, requests).repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no")
    stays.write.mode("errorifexists").partitionBy("path").parquet(f"{out_dir}/lines")
    leaks.erasure_receipts(lines, requests).write.mode("errorifexists").parquet(f"{out_dir}/receipts")
    return spark.read.schema("line_no BIGINT, line STRING, path STRING").parquet(f"{out_dir}/lines").select("path", "line_no", "line")


def erase_leaked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaked lines that stay once everyone who asked for it is erased."""
    checks = read_table(spark, data_dir, "exposure_checks")
    return run_erase_leaked_accounts(spark, dump_lines(spark, data_dir), checks, new_output_dir(spark, "erase_leaked_accounts"))
