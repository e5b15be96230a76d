"""One trustworthy table of events from shop files with split prices, replayed lines and broken records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import shop as S


def repaired_fields(line: Column | str) -> Column:
    """The fields of a line. Where a decimal comma has split the price in two, they are one again."""
    parts = S.split_fields(line)
    whole, cents = F.get(parts, S.FIELD["price"]), F.get(parts, S.FIELD["price"] + 1)
    is_split = (F.size(parts) == len(S.SHOP_FIELDS) + 1) & whole.rlike("^[0-9]+$") & cents.rlike("^[0-9]{2}$")
    before, behind = F.slice(parts, 1, S.FIELD["price"]), F.slice(parts, S.FIELD["price"] + 3, len(S.SHOP_FIELDS))
    return F.when(is_split, F.concat(before, F.array(F.concat_ws(".", whole, cents)), behind)).otherwise(parts)


def line_problem(parts: Column) -> Column:
    """Why the line of these fields can't be used, or NULL."""
    return (
        F.when(F.size(parts) != len(S.SHOP_FIELDS), F.lit("field_count"))
        .when(~S.price_is_valid(S.field(parts, "price")), F.lit("bad_price"))
        .when(S.parse_event_time(S.field(parts, "event_time")).isNull(), F.lit("bad_event_time"))
    )


def is_skipped(line: str = "line") -> Column:
    """Empty lines and headers."""
    return (F.col(line) == "") | (F.substring_index(line, ",", 1) == "event_time")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line, reason)`` of every line that is no event."""
    return lines.where(~is_skipped()).select("path", "line_no", "line", line_problem(repaired_fields("line")).alias("reason")).where("reason IS NOT NULL")


def clean_events(lines: DataFrame) -> DataFrame:
    """One typed row for each different text of a line, with where it stands first and ``n_copies``.

    Copies are counted before anything is parsed. Copies, quarantined and skipped lines add up to all lines.
    """
    place = F.min(F.struct("path", "line_no")).alias("first")
    texts = lines.where(~is_skipped()).groupBy("line").agg(place, F.count(F.lit(1)).alias("n_copies"))
    parts = F.col("fields")
    events = texts.select("first", "n_copies", repaired_fields("line").alias("fields")).where(line_problem(parts).isNull())
    typed = {"event_time": S.parse_event_time, "event_type": F.upper, "price": S.price_number}
    fields = (typed.get(name, lambda text: text)(S.field(parts, name)).alias(name) for name in S.SHOP_FIELDS)
    return events.select("first.path", "first.line_no", *fields, "n_copies")
