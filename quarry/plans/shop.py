"""Shop-event jobs, runnable over a folder holding ``shop_lines.parquet``.

``shop_lines`` holds the monthly event files as rows ``(path, line_no, line)``, the same shape
:func:`quarry.sources.files.scan_lines` gives for files on disk, so every job here runs
unchanged on either. Jobs that write output take an output folder; the ``(spark, data_dir)``
forms write under the session's shared work folder and return what they read back.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import shop as ops
from quarry.operators import shop_cleaning, shop_demand, shop_users
from quarry.plans.common import derived_dir, is_complete, read_table, written
from quarry.session import new_output_dir
from quarry.sinks.tables import sink_parquet, sink_table
from quarry.sources.catalog import register_default_names_table, register_delimited_table, register_shop_events_table
from quarry.sinks.text import read_text_tsv, read_text_tuple, sink_text_tsv, sink_text_tuple

SHOP_TABLE = "shop_lines"

# Shared DuckDB pieces: the split fields and the flagship key and price rules over shop_lines.
_DECIMAL_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_SHOP_FIELDS_SQL = """
  SELECT path, line_no, line,
         coalesce(p[2], '') AS event_type, coalesce(p[5], '') AS code,
         coalesce(p[6], '') AS brand, coalesce(p[7], '') AS price_text
  FROM (SELECT path, line_no, line, string_split(line, ',') AS p FROM shop_lines)
"""
_SHOP_PRICED_SQL = f"""
  SELECT path, line_no, line, event_type,
         CASE WHEN split_part(code, '.', 1) <> '' THEN upper(split_part(code, '.', 1)) ELSE brand END AS key,
         CASE WHEN trim(price_text) = '' THEN CAST(0 AS DECIMAL(30,8))
              ELSE CAST(trim(price_text) AS DECIMAL(30,8)) END AS price
  FROM ({_SHOP_FIELDS_SQL})
  WHERE trim(price_text) = '' OR regexp_matches(trim(price_text), {_DECIMAL_RE})
"""

CATEGORY_TOTALS_SQL = f"""
SELECT key, CAST(SUM(price) AS DOUBLE) AS value
FROM ({_SHOP_PRICED_SQL}) WHERE key <> ''
GROUP BY key
"""

CATEGORY_TOTALS_BY_MONTH_SQL = f"""
SELECT regexp_extract(path, '(^|/)shop/([^/]+)/', 2) AS month, key, CAST(SUM(price) AS DOUBLE) AS value
FROM ({_SHOP_PRICED_SQL}) WHERE key <> ''
GROUP BY 1, 2
"""

PURCHASE_TOTALS_BY_CATEGORY_SQL = f"""
SELECT key, CAST(SUM(price) AS DOUBLE) AS revenue, CAST(COUNT(*) AS BIGINT) AS n_purchases
FROM ({_SHOP_PRICED_SQL}) WHERE key <> '' AND lower(trim(event_type)) = 'purchase'
GROUP BY key
"""

CATEGORY_WEIGHTED_COUNTS_SQL = f"""
SELECT key, CAST(count_if(price_text <> '') AS DOUBLE) * (49995000.0 / 199990000.0) AS value
FROM (SELECT CASE WHEN split_part(code, '.', 1) <> '' THEN upper(split_part(code, '.', 1)) ELSE brand END AS key,
             price_text FROM ({_SHOP_FIELDS_SQL}))
WHERE key <> ''
GROUP BY key
"""

TOP_CATEGORY_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, key) AS INTEGER) AS rank, key, value
FROM ({CATEGORY_TOTALS_SQL})
ORDER BY value DESC, key
LIMIT 10
"""

SHOP_LINE_QUARANTINE_SQL = f"""
SELECT path, line_no, reason FROM (
  SELECT path, line_no,
    CASE WHEN line = '' THEN 'empty'
         WHEN coalesce(p[1], '') = 'event_time' THEN 'header'
         WHEN len(p) < 9 THEN 'short'
         WHEN len(p) > 9 THEN 'long'
         WHEN NOT (trim(coalesce(p[7], '')) = '' OR regexp_matches(trim(coalesce(p[7], '')), {_DECIMAL_RE})) THEN 'bad_price'
         WHEN NOT regexp_matches(coalesce(p[1], ''), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC$')
              OR try_strptime(substr(p[1], 1, 19), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM (SELECT path, line_no, line, string_split(line, ',') AS p FROM shop_lines)
) WHERE reason IS NOT NULL
"""

# DuckDB: the enriched record of every valid non-empty line.
ENRICH_SHOP_EVENTS_SQL = rf"""
SELECT path, line_no, coalesce(p[1], '') AS event_time, upper(coalesce(p[2], '')) AS event_type,
       coalesce(p[3], '') AS product_id, coalesce(p[4], '') AS category_id, coalesce(p[5], '') AS category_code,
       nullif(upper(coalesce(lv[1], '')), '') AS category_general, upper(lv[2]) AS subcategory,
       coalesce(p[6], '') AS brand,
       CAST(CASE WHEN trim(coalesce(p[7], '')) = '' THEN CAST(0 AS DECIMAL(30,8))
                 ELSE CAST(trim(p[7]) AS DECIMAL(30,8)) END AS DOUBLE) AS price,
       coalesce(p[8], '') AS user_id
FROM (SELECT path, line_no, p, string_split(regexp_replace(coalesce(p[5], ''), '\.+$', ''), '.') AS lv
      FROM (SELECT path, line_no, line, string_split(line, ',') AS p FROM shop_lines WHERE line <> ''))
WHERE trim(coalesce(p[7], '')) = '' OR regexp_matches(trim(coalesce(p[7], '')), {_DECIMAL_RE})
"""

CATEGORY_SUBCATEGORY_TOTALS_SQL = f"""
SELECT category_general, subcategory, CAST(COUNT(*) AS BIGINT) AS n_events,
       CAST(SUM(CAST(price AS DECIMAL(30,8))) AS DOUBLE) AS total
FROM ({ENRICH_SHOP_EVENTS_SQL})
GROUP BY 1, 2
"""


def _event_time_sql(text: str) -> str:
    """DuckDB expression: the UTC event time of a text, NULL when it does not parse."""
    pattern = "'^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})( UTC)?$'"
    return (
        f"try_strptime(regexp_extract({text}, {pattern}, 1) || ' ' || regexp_extract({text}, {pattern}, 2), "
        "'%Y-%m-%d %H:%M:%S')"
    )


LATE_SHOP_LINES_SQL = f"""
SELECT path, line_no, ts AS event_time, file_month FROM (
  SELECT path, line_no, {_event_time_sql("coalesce(p[1], '')")} AS ts,
         regexp_extract(path, '(^|/)shop/([^/]+)/', 2) AS file_month
  FROM (SELECT path, line_no, string_split(line, ',') AS p FROM shop_lines))
WHERE ts IS NOT NULL AND strftime(ts, '%Y-%m') IS DISTINCT FROM strftime(strptime(file_month || '-01', '%Y-%b-%d'), '%Y-%m')
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(strftime({_event_time_sql("event_time")}, '%Y%m%d') AS INTEGER) AS date_key,
       event_type, CAST(COUNT(*) AS BIGINT) AS n_events, CAST(SUM(CAST(price AS DECIMAL(30,8))) AS DOUBLE) AS total
FROM ({ENRICH_SHOP_EVENTS_SQL})
GROUP BY 1, 2
"""

CATEGORY_TOTALS_BY_EVENT_TYPE_SQL = f"""
SELECT upper(trim(event_type)) AS event_type, key, CAST(COUNT(*) AS BIGINT) AS n_events, CAST(SUM(price) AS DOUBLE) AS value
FROM ({_SHOP_PRICED_SQL}) WHERE key <> ''
GROUP BY 1, 2
"""

COUNT_BY_PREDICATE_SQL = """
SELECT CAST(count_if(coalesce(string_split(line, ',')[7], '') = '') AS BIGINT) AS inside,
       CAST(count_if(coalesce(string_split(line, ',')[7], '') <> '') AS BIGINT) AS outside
FROM shop_lines
"""

ESTIMATE_RATIO_SQL = """
SELECT hits, n, CASE WHEN n = 0 THEN NULL ELSE 100.0 * hits / n END AS estimate FROM (
  SELECT CAST(count_if(coalesce(string_split(line, ',')[2], '') = 'purchase') AS BIGINT) AS hits,
         CAST(COUNT(*) AS BIGINT) AS n
  FROM shop_lines)
"""


def shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_TABLE)


# ---------------------------------------------------------------------------------------------
# Flagship: category totals


def run_category_totals(spark: SparkSession, inputs: list[DataFrame], out_dir: str) -> DataFrame:
    """Category-or-brand totals over one or more monthly inputs read as one.

    Writes ``(key,value)`` lines in key order to ``out_dir/totals`` (failing if it exists) and
    the rejected lines to ``out_dir/rejected`` as Parquet; returns ``(key, value)`` read back.
    """
    lines = reduce(DataFrame.unionByName, inputs)
    totals, rejected = ops.category_totals(lines)
    sink_text_tuple(totals.orderBy("key"), "key", "value", f"{out_dir}/totals")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    back = read_text_tuple(spark, f"{out_dir}/totals")
    return back.select("key", F.col("value").cast("double").alias("value")).orderBy("key")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: sum of price per top category, falling back to brand, over both months."""
    return run_category_totals(spark, [shop_lines(spark, data_dir)], new_output_dir(spark, "category_totals"))


def run_category_totals_sharded(spark: SparkSession, lines: DataFrame, out_dir: str, n_shards: int = 4) -> DataFrame:
    """Totals written as ``n_shards`` key-sorted shards of ``key<TAB>value`` lines.

    Each key is hashed to one shard and shards are sorted inside; returns ``(shard, key, value)``
    read back, the shard taken from the file name.
    """
    totals, rejected = ops.category_totals(lines)
    sharded = totals.repartition(n_shards, "key").sortWithinPartitions("key")
    sink_text_tsv(sharded, "key", "value", f"{out_dir}/totals")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    back = read_text_tsv(spark, f"{out_dir}/totals")
    return back.select(
        F.regexp_extract("_file", r"^part-([0-9]+)", 1).cast("int").alias("shard"),
        "key",
        F.col("value").cast("double").alias("value"),
    )


def category_totals_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over every file under the root, as four key-sorted shards."""
    return run_category_totals_sharded(spark, shop_lines(spark, data_dir), new_output_dir(spark, "category_totals_sharded"))


def run_category_totals_table(spark: SparkSession, location: str, source_table: str, result_table: str) -> DataFrame:
    """Table form of the totals: register the shop files at ``location`` as catalog table
    ``source_table`` with columns ``_c0.._c8``, total them with NULL handling, and save the
    result as managed Parquet table ``result_table``, replacing an earlier one. Returns the saved
    table in key order, NULL first."""
    raw = register_default_names_table(spark, source_table, location)
    sink_table(ops.category_totals_table(raw), result_table)
    return spark.table(result_table).orderBy(F.col("key").asc_nulls_first())


def load_shop_events_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Define the typed nine-column table over the shop files at ``location`` and read it."""
    return register_shop_events_table(spark, name, location)


def run_category_weighted_counts(spark: SparkSession, lines: DataFrame, out_dir: str, weight: float = 49995000 / 199990000) -> DataFrame:
    """Constant-weight counts written as ``key<TAB>value`` lines; returns them read back."""
    sink_text_tsv(ops.category_weighted_counts(lines, weight), "key", "value", out_dir)
    back = read_text_tsv(spark, out_dir)
    return back.select("key", F.col("value").cast("double").alias("value"))


def category_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a price adds a fixed weight to its category-or-brand key."""
    return run_category_weighted_counts(spark, shop_lines(spark, data_dir), new_output_dir(spark, "category_weighted_counts"))


def category_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals kept apart per monthly input folder."""
    return ops.category_totals_by_month(shop_lines(spark, data_dir))


def category_totals_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-or-brand totals and event counts per event type."""
    return ops.category_totals_by_event_type(shop_lines(spark, data_dir))


def purchase_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of purchases per category-or-brand key."""
    return ops.purchase_totals_by_category(shop_lines(spark, data_dir))


SHOP_SESSION_FUNNEL_SQL = """
SELECT month, CAST(COUNT(*) AS BIGINT) AS n_sessions, CAST(count_if(v) AS BIGINT) AS n_viewed,
       CAST(count_if(c) AS BIGINT) AS n_carted, CAST(count_if(pu) AS BIGINT) AS n_purchased
FROM (
  SELECT month, session, bool_or(ev = 'view') AS v, bool_or(ev = 'cart') AS c, bool_or(ev = 'purchase') AS pu
  FROM (SELECT regexp_extract(path, '(^|/)shop/([^/]+)/', 2) AS month,
               coalesce(string_split(line, ',')[9], '') AS session,
               lower(trim(coalesce(string_split(line, ',')[2], ''))) AS ev
        FROM shop_lines
        WHERE len(string_split(line, ',')) = 9 AND string_split(line, ',')[1] <> 'event_time')
  WHERE session <> ''
  GROUP BY 1, 2)
GROUP BY month
"""

TOP_PRODUCTS_BY_EVENTS_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, n_events FROM (
  SELECT month, product_id, n_events,
         row_number() OVER (PARTITION BY month ORDER BY n_events DESC, product_id) AS rank
  FROM (SELECT regexp_extract(path, '(^|/)shop/([^/]+)/', 2) AS month,
               coalesce(string_split(line, ',')[3], '') AS product_id, CAST(COUNT(*) AS BIGINT) AS n_events
        FROM shop_lines WHERE line <> '' AND NOT starts_with(line, 'event_time,') GROUP BY 1, 2))
WHERE rank <= 20
"""


def shop_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions per monthly input and how many viewed, carted and purchased."""
    return ops.session_funnel(shop_lines(spark, data_dir))


def top_products_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the most event lines in each monthly input."""
    return ops.top_products_by_events(shop_lines(spark, data_dir), 20)


def top_category_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the highest totals, ranked from 1.

    ``orderBy().limit(k)`` plans a per-task top-k and a merge of k rows per task, so no task sees
    more than its own share plus k rows per task; the rank window runs over those k rows only.
    """
    totals, _ = ops.category_totals(shop_lines(spark, data_dir))
    top = totals.orderBy(F.col("value").desc(), F.col("key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("key").asc()))
    return top.select(rank.cast("int").alias("rank"), "key", "value")


# ---------------------------------------------------------------------------------------------
# Enriched records and the partitioned table


def enrich_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-field enriched record of every valid shop line."""
    return ops.enrich_shop_events(shop_lines(spark, data_dir))


def category_subcategory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and price totals per top category and subcategory."""
    return ops.category_subcategory_totals(shop_lines(spark, data_dir))


ENRICHED_COLUMNS_DDL = (
    "event_time TIMESTAMP, product_id STRING, category_id STRING, category_code STRING, "
    "category_general STRING, subcategory STRING, brand STRING, price DOUBLE, user_id STRING, "
    "event_type STRING, date_key INT"
)


# Space-delimited text options of the partitioned table. Every field is quoted on write: with a
# space delimiter, Spark's CSV reader mis-splits a quoted field that starts with spaces when it
# reads only some columns, and quoting all fields avoids that. NULL is written as a comma, which no
# field can hold.
ENRICHED_TEXT_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": '"',
    "nullValue": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
ENRICHED_PARTITIONS = ["event_type", "date_key"]


def write_enriched_partitioned(lines: DataFrame, location: str, mode: str = "overwrite") -> None:
    """Write enriched events as space-delimited text in ``event_type=/date_key=`` folders.

    Rows are rebalanced on the partition columns first, so each task writes few folders;
    adaptive execution splits a folder that holds a large share of all rows (a peak day) over
    several tasks instead of one.
    """
    rows = ops.enriched_for_table(lines)
    (
        rows.hint("rebalance", *ENRICHED_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*ENRICHED_PARTITIONS)
        .options(quoteAll="true", emptyValue='""', **ENRICHED_TEXT_OPTIONS)
        .csv(location)
    )


def register_enriched_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register an external partitioned table over the folders and discover its partitions."""
    options = {**ENRICHED_TEXT_OPTIONS, "emptyValue": "", "mode": "PERMISSIVE"}
    register_delimited_table(spark, name, location, ENRICHED_COLUMNS_DDL, options, ENRICHED_PARTITIONS)
    return read_enriched_table(spark, name)


def read_enriched_table(spark: SparkSession, name: str) -> DataFrame:
    """The registered table as it was written: a partition folder can't be named by an empty event
    type, which no event lacks, so NULL stands for it there."""
    return spark.table(name).withColumn("event_type", F.coalesce("event_type", F.lit("")))


def _table_name(prefix: str, location: str) -> str:
    """A catalog name unique to a table location."""
    return f"{prefix}_{hashlib.sha1(location.encode('utf-8')).hexdigest()[:10]}"


# Registered enriched tables, by application and location.
_ENRICHED: dict[tuple[str, str], str] = {}


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitioned enriched table of an input folder, written and registered once per
    application and then reused."""
    location = derived_dir(spark, data_dir, SHOP_TABLE, "enriched_events")
    key = (spark.sparkContext.applicationId, location)
    if key in _ENRICHED and spark.catalog.tableExists(_ENRICHED[key]):
        return read_enriched_table(spark, _ENRICHED[key])
    if not is_complete(spark, location):
        write_enriched_partitioned(shop_lines(spark, data_dir), location)
    name = _table_name("enriched_events", location)
    table = register_enriched_table(spark, name, location)
    _ENRICHED[key] = name
    return table


def load_enriched_events_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched events as a partitioned external text table and read it back."""
    location = new_output_dir(spark, "enriched_events")
    write_enriched_partitioned(shop_lines(spark, data_dir), location, mode="errorifexists")
    return register_enriched_table(spark, _table_name("enriched_events", location), location)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and price total per day and event type, grouped on the partition columns."""
    return ops.daily_event_counts(enriched_table(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Checks over lines


def late_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived in a later monthly input than the month they happened in."""
    return ops.late_shop_lines(shop_lines(spark, data_dir))


def run_shop_line_quarantine(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every malformed line, its text and its reason to ``out_dir`` as Parquet; return
    ``(path, line_no, reason)`` read back."""
    ops.shop_line_quarantine(lines).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("path", "line_no", "reason")


def shop_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report: each malformed shop line with the first reason it fails."""
    return run_shop_line_quarantine(spark, shop_lines(spark, data_dir), new_output_dir(spark, "shop_line_quarantine"))


# ---------------------------------------------------------------------------------------------
# Clean events and users


def run_clean_shop_events(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean events to the table ``out_dir/events`` and the lines that are none to ``out_dir/quarantine``, replacing earlier
    ones; return the events read back."""
    sink_parquet(shop_cleaning.clean_events(lines), f"{out_dir}/events")
    sink_parquet(shop_cleaning.quarantined_lines(lines), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/events")


def clean_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed event for each different line, split prices repaired, with the number of its copies."""
    return run_clean_shop_events(spark, shop_lines(spark, data_dir), new_output_dir(spark, "clean_shop_events"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most alike in their users."""
    return shop_users.related_products(shop_lines(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back in the weeks after their first, per weekly cohort."""
    return shop_users.weekly_retention(shop_lines(spark, data_dir))


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases per category or brand in the last week, as expected from the weeks before, beside the actual ones."""
    return shop_demand.forecast_demand(written(spark, shop_demand.category_purchases(shop_lines(spark, data_dir)), "category_purchases"))


def product_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly stock of each product that lasts in 95 of 100 weeks simulated from past sales."""
    return shop_demand.stock_levels(written(spark, shop_demand.product_purchases(shop_lines(spark, data_dir)), "product_purchases"))
