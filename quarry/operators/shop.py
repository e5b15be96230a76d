"""Shop-event jobs over lines ``(path, line_no, line)`` of comma-separated event files.

Each aggregate is planned as scan -> one projection that splits and parses every line once ->
partial aggregate -> exchange -> final aggregate. Lines that do not count are grouped under a
NULL key and that group is dropped after the aggregate (see :func:`counted_groups`). The partial
aggregate runs before the shuffle, which also absorbs hot keys (one product can hold a large
share of all lines): each task sends one row per key, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import shop as S


def _parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with their split fields as ``_f``."""
    return lines.withColumn("_f", S.split_fields(line_col))


def _field(name: str | int):
    """A field of the split line in ``_f``; '' when absent."""
    return S.field(F.col("_f"), name)


def _field_or_null(name: str):
    """A field of the split line in ``_f``; NULL when absent or empty."""
    return F.nullif(_field(name), F.lit(""))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of lines whose price is not empty and not a decimal number."""
    p = _parsed(lines)
    return p.where(~S.price_is_valid(_field("price"))).select("path", "line_no", "line")


def keyed_prices(lines: DataFrame, keep: list = (), condition=None) -> DataFrame:
    """``(keep..., key, price)`` with the flagship rules, one parse per line.

    ``key`` is NULL for lines that are not counted: a price that is not a number, an empty
    category-or-brand key, or ``condition`` (a Column over the split fields) failing.
    """
    p = _parsed(lines)
    price = S.price_parts(_field("price"))
    key = S.key_category_or_brand(_field("category_code"), _field("brand"))
    counted = price.isNotNull() & (key != "")
    if condition is not None:
        counted = counted & condition
    return p.select(*keep, F.when(counted, key).alias("key"), price.alias("price"))


def counted_groups(keyed: DataFrame, group_cols: list[str], *aggs) -> DataFrame:
    """Aggregate per ``group_cols`` and ``key``, dropping the group of uncounted lines.

    Uncounted lines share the NULL key and are dropped after the aggregate by a count of keys.
    A condition on an aggregate result stays above the aggregate; a row filter on the parsed
    key would be pushed below the parsing projection, and every line would be split again.
    """
    grouped = keyed.groupBy(*group_cols, "key").agg(*aggs, F.count("key").alias("_counted"))
    return grouped.where(F.col("_counted") > 0)


def category_totals(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum of price per category-or-brand key: ``(key, value DOUBLE)``, and the rejected lines.

    Every event type adds its price; duplicates count each time. Totals are exact decimal sums,
    turned into DOUBLE at the end.
    """
    totals = counted_groups(keyed_prices(lines), [], S.price_total().alias("value"))
    return totals.select("key", "value"), rejected_lines(lines)


def category_totals_by_month(lines: DataFrame) -> DataFrame:
    """``(month, key, value)``: the totals kept apart per monthly input folder."""
    keyed = keyed_prices(lines, [S.month_folder(F.col("path")).alias("month")])
    return counted_groups(keyed, ["month"], S.price_total().alias("value")).select("month", "key", "value")


def category_totals_by_event_type(lines: DataFrame) -> DataFrame:
    """``(event_type, key, n_events, value)``: the flagship totals split by upper-cased event
    type, a funnel view from views to purchases."""
    keyed = keyed_prices(lines, [F.upper(F.trim(_field("event_type"))).alias("event_type")])
    grouped = counted_groups(keyed, ["event_type"], S.price_total().alias("value"))
    return grouped.select("event_type", "key", F.col("_counted").alias("n_events"), "value")


def purchase_totals_by_category(lines: DataFrame) -> DataFrame:
    """``(key, revenue, n_purchases)`` over purchase lines only (event type, any case)."""
    is_purchase = F.lower(F.trim(_field("event_type"))) == "purchase"
    grouped = counted_groups(keyed_prices(lines, condition=is_purchase), [], S.price_total().alias("revenue"))
    return grouped.select("key", "revenue", F.col("_counted").alias("n_purchases"))


def category_weighted_counts(lines: DataFrame, weight: float = 49995000 / 199990000) -> DataFrame:
    """``(key, value)``: each line with a non-empty price adds ``weight`` to its key.

    No price is parsed; keys whose lines are all unpriced get 0.
    """
    p = _parsed(lines)
    key = S.key_category_or_brand(_field("category_code"), _field("brand"))
    keyed = p.select(F.when(key != "", key).alias("key"), (_field("price") != "").alias("priced"))
    grouped = counted_groups(keyed, [], F.count_if("priced").alias("_priced"))
    return grouped.select("key", (F.col("_priced").cast("double") * F.lit(float(weight))).alias("value"))


def category_totals_table(raw: DataFrame) -> DataFrame:
    """Totals over a nine-column table ``_c0.._c8`` whose missing fields are NULL.

    The key falls back to the brand only when the category code is NULL; NULL and '' are
    separate keys, unparsable prices are NULL, and a group of only NULL prices sums to NULL.
    """
    key = S.key_category_or_brand_nullable(F.col("_c4"), F.col("_c5"))
    return (
        raw.select(key.alias("key"), S.price_parts(F.col("_c6"), empty=None).alias("price"))
        .groupBy("key")
        .agg(S.price_total().alias("value"))
    )


def enrich_shop_events(lines: DataFrame) -> DataFrame:
    """The ten-field enriched record per valid non-empty line, with its path and line number."""
    p = _parsed(lines).where(F.col("line") != "")
    general, sub = S.category_levels(_field("category_code"))
    return p.where(S.price_is_valid(_field("price"))).select(
        "path",
        "line_no",
        _field("event_time").alias("event_time"),
        F.upper(_field("event_type")).alias("event_type"),
        _field("product_id").alias("product_id"),
        _field("category_id").alias("category_id"),
        _field("category_code").alias("category_code"),
        general.alias("category_general"),
        sub.alias("subcategory"),
        _field("brand").alias("brand"),
        S.price_number(_field("price")).alias("price"),
        _field("user_id").alias("user_id"),
    )


def category_subcategory_totals(lines: DataFrame) -> DataFrame:
    """``(category_general, subcategory, n_events, total)`` over the enriched records.

    Either level may be NULL, a value of its own, so uncounted lines (empty, or a price that is
    not a number) are grouped under a NULL pair instead and that group is dropped after the
    aggregate, as in :func:`counted_groups`.
    """
    p = _parsed(lines)
    general, sub = S.category_levels(_field("category_code"))
    price = S.price_parts(_field("price"))
    counted = (F.col("line") != "") & price.isNotNull()
    pair = F.when(counted, F.struct(general.alias("category_general"), sub.alias("subcategory")))
    grouped = p.select(pair.alias("pair"), price.alias("price")).groupBy("pair").agg(
        F.count("pair").alias("n_events"), S.price_total().alias("total")
    )
    return grouped.where(F.col("n_events") > 0).select(
        "pair.category_general", "pair.subcategory", "n_events", "total"
    )


def enriched_for_table(lines: DataFrame) -> DataFrame:
    """Enriched rows in the partitioned table's layout: typed event time, ``event_type`` and
    ``date_key`` last (they become partition folders)."""
    e = enrich_shop_events(lines)
    ts = S.parse_event_time(F.col("event_time"))
    return e.select(
        ts.alias("event_time"),
        "product_id",
        "category_id",
        "category_code",
        "category_general",
        "subcategory",
        "brand",
        "price",
        "user_id",
        "event_type",
        S.date_key(F.col("event_time"), ts).alias("date_key"),
    )


def daily_event_counts(enriched_table: DataFrame) -> DataFrame:
    """``(date_key, event_type, n_events, total)`` from the partitioned enriched table.

    Grouping on the partition columns reads only them and ``price``.
    """
    rows = enriched_table.select("date_key", "event_type", S.split_price(F.col("price")).alias("price"))
    return rows.groupBy("date_key", "event_type").agg(F.count(F.lit(1)).alias("n_events"), S.price_total().alias("total"))


def typed_shop_events(lines: DataFrame) -> DataFrame:
    """The nine typed columns of a delimited shop table, one row per non-empty line."""
    p = _parsed(lines).where(F.col("line") != "")
    return p.select(
        S.parse_event_time(_field("event_time")).alias("event_time"),
        _field_or_null("event_type").alias("event_type"),
        _field_or_null("product_id").alias("product_id"),
        _field_or_null("category_id").alias("category_id"),
        _field_or_null("category_code").alias("category_code"),
        _field_or_null("brand").alias("brand"),
        S.price_number(_field("price"), empty=None).alias("price"),
        _field_or_null("user_id").alias("user_id"),
        _field_or_null("user_session").alias("user_session"),
    )


def late_shop_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, event_time, file_month)`` of events whose month differs from the
    month of the input folder they arrived in.

    Both months are compared as 'yyyy-MM' text: the event's from its UTC time text, the folder's
    from its name ('2026-Oct'), so the session time zone plays no part.
    """
    p = _parsed(lines)
    text = _field("event_time")
    ts = S.parse_event_time(text)
    event_month = F.substring(F.regexp_extract(text, S.EVENT_TIME_LOOSE, 1), 1, 7)
    month = S.month_folder(F.col("path"))
    folder_month = F.date_format(F.try_to_timestamp(F.concat(month, F.lit("-01")), F.lit("yyyy-MMM-dd")), "yyyy-MM")
    return (
        p.select("path", "line_no", ts.alias("event_time"), month.alias("file_month"),
                 event_month.alias("_em"), folder_month.alias("_fm"))
        .where(F.col("event_time").isNotNull() & ~F.col("_em").eqNullSafe(F.col("_fm")))
        .drop("_em", "_fm")
    )


def session_funnel(lines: DataFrame) -> DataFrame:
    """``(month, n_sessions, n_viewed, n_carted, n_purchased)``: per monthly input, the user
    sessions seen and how many of them had a view, a cart and a purchase event (event type in
    any case, spaces around ignored). Header lines and lines without exactly nine fields are left out,
    and so are lines without a session.

    Sessions are reduced to one row each with three flags (a partial aggregate), then counted
    per month.
    """
    p = _parsed(lines)
    event = F.lower(F.trim(_field("event_type")))
    session = _field("user_session")
    is_event = (F.size("_f") == len(S.SHOP_FIELDS)) & (_field("event_time") != "event_time")
    rows = p.select(
        S.month_folder(F.col("path")).alias("month"),
        F.when((session != "") & is_event, session).alias("session"),
        (event == "view").alias("is_view"),
        (event == "cart").alias("is_cart"),
        (event == "purchase").alias("is_purchase"),
    )
    sessions = rows.groupBy("month", "session").agg(
        F.max("is_view").alias("viewed"), F.max("is_cart").alias("carted"), F.max("is_purchase").alias("purchased")
    )
    per_month = sessions.groupBy("month").agg(
        F.count("session").alias("n_sessions"),
        F.count_if(F.col("session").isNotNull() & F.col("viewed")).alias("n_viewed"),
        F.count_if(F.col("session").isNotNull() & F.col("carted")).alias("n_carted"),
        F.count_if(F.col("session").isNotNull() & F.col("purchased")).alias("n_purchased"),
    )
    return per_month.where(F.col("n_sessions") > 0)


def top_products_by_events(lines: DataFrame, k: int = 20) -> DataFrame:
    """``(month, rank, product_id, n_events)``: per monthly input, the ``k`` products with the
    most lines, empty and header lines left out, ties by product id; these are the hot keys that skew category totals.

    Lines are counted per month and product with a partial aggregate; the rank filter lets
    Spark keep only the top ``k`` per month in each task before the month shuffle.
    """
    p = _parsed(lines).where((F.col("line") != "") & ~F.col("line").startswith("event_time,"))
    counts = p.select(S.month_folder(F.col("path")).alias("month"), _field("product_id").alias("product_id")).groupBy(
        "month", "product_id"
    ).agg(F.count(F.lit(1)).alias("n_events"))
    order = Window.partitionBy("month").orderBy(F.col("n_events").desc(), F.col("product_id").asc())
    ranked = counts.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "product_id", "n_events")


SHOP_REASONS = ["empty", "header", "short", "long", "bad_price", "bad_time"]


def shop_line_quarantine(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line, reason)`` for each malformed line; the first failing check wins."""
    p = _parsed(lines)
    n = F.size(F.col("_f"))
    f0 = _field(0)
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(f0 == "event_time", F.lit("header"))
        .when(n < 9, F.lit("short"))
        .when(n > 9, F.lit("long"))
        .when(~S.price_is_valid(_field("price")), F.lit("bad_price"))
        .when(~S.is_strict_event_time(f0), F.lit("bad_time"))
    )
    return p.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
