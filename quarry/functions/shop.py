"""Column expressions for comma-separated shop event lines.

A shop line holds nine fields split on every comma, with no quoting:
event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
user_session. Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Field names of a shop line, by position.
SHOP_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]
FIELD = {name: i for i, name in enumerate(SHOP_FIELDS)}

# A decimal number: optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Prices are added as exact decimals and turned into DOUBLE only at the end, so totals do not
# depend on row order. 22 integer digits and 8 fraction digits.
PRICE_TYPE = DecimalType(30, 8)

# Event times: date, a space or 'T', time, optional ' UTC'. The strict form drops the 'T' option
# and requires the zone. The first group of EVENT_TIME_CORE is the date and time part.
EVENT_TIME_CORE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(?: UTC)?$"
EVENT_TIME_LOOSE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})( UTC)?$"
EVENT_TIME_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"


def split_fields(line: Column | str) -> Column:
    """The pieces of a line split on every comma; trailing empty pieces are kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(parts: Column, name_or_pos: str | int) -> Column:
    """One field of a split line; an absent field is the empty string."""
    pos = FIELD[name_or_pos] if isinstance(name_or_pos, str) else name_or_pos
    return F.coalesce(F.get(parts, pos), F.lit(""))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def is_decimal_text(text: Column) -> Column:
    """True when the text, white space around ignored, is a decimal number."""
    return _trimmed(text).rlike(DECIMAL_NUMBER)


def price_is_valid(price_text: Column) -> Column:
    """An empty price is valid (it counts 0); otherwise it must be a decimal number."""
    return (_trimmed(price_text) == "") | is_decimal_text(price_text)


def price_parts(price_text: Column, empty: str | None = "0") -> Column:
    """A price as struct<exact, rest>, or NULL when the text is not a number.

    ``exact`` holds the price as a decimal. A price that :data:`PRICE_TYPE` can't hold exactly (very
    large, or with more than eight fraction digits) is a DOUBLE in ``rest`` instead, so that no
    price is lost or rounded away. An empty text counts as ``empty``.
    """
    trimmed = _trimmed(price_text)
    number = F.when(trimmed == "", F.lit(empty)).otherwise(trimmed)
    return F.when(number.rlike(DECIMAL_NUMBER), split_price(number))


def split_price(number: Column) -> Column:
    """struct<exact, rest> of a number, given as text or DOUBLE."""
    exact, double = number.try_cast(PRICE_TYPE), number.try_cast("double")
    fits = F.coalesce(exact.cast("double") == double, F.lit(False))
    return F.struct(F.when(fits, exact).alias("exact"), F.when(~fits, double).alias("rest"))


def price_total(parts: str = "price") -> Column:
    """DOUBLE sum of :func:`price_parts`: NULL when there is no price. The exact part doesn't
    depend on the order of rows."""
    exact, rest = F.sum(f"{parts}.exact").cast("double"), F.sum(f"{parts}.rest")
    return F.coalesce(exact + rest, exact, rest)


def price_number(price_text: Column, empty: str | None = "0") -> Column:
    """A price as DOUBLE; NULL when the text is not a number. An empty text counts as ``empty``."""
    trimmed = _trimmed(price_text)
    number = F.when(trimmed == "", F.lit(empty)).otherwise(trimmed)
    return F.when(number.rlike(DECIMAL_NUMBER), number.try_cast("double"))


def category_first_part(code: Column) -> Column:
    """The part of a dotted category code before its first dot ('' for '.misc')."""
    return F.substring_index(code, ".", 1)


def key_category_or_brand(code: Column, brand: Column) -> Column:
    """Upper-cased top category, or the brand exactly as written when that part is empty."""
    first = category_first_part(code)
    return F.when(first != "", F.upper(first)).otherwise(brand)


def key_category_or_brand_nullable(code: Column, brand: Column) -> Column:
    """Table form: the brand (maybe NULL) only when the code is NULL; else the upper-cased
    first part, which may be ''."""
    return F.when(code.isNull(), brand).otherwise(F.upper(category_first_part(code)))


def category_levels(code: Column) -> tuple[Column, Column]:
    """(category_general, subcategory) of a dotted code.

    Trailing dots are removed first. The first piece, upper-cased, is NULL when empty; the
    second, upper-cased, is NULL when absent and '' when empty.
    """
    parts = F.split(F.regexp_replace(code, r"\.+$", ""), r"\.", -1)
    general = F.upper(F.get(parts, 0))
    return F.when(general != "", general), F.upper(F.get(parts, 1))


def _event_time_part(text: Column, start: int, length: int) -> Column:
    return F.substring(F.regexp_extract(text, EVENT_TIME_CORE, 1), start, length).try_cast("int")


def parse_event_time(text: Column) -> Column:
    """UTC TIMESTAMP from 'YYYY-MM-DD HH:MM:SS', with a space or 'T', optional ' UTC'.

    Any other text, or an impossible date or time, gives NULL. One regex match finds the fields
    and the timestamp is built from them in UTC, so the result does not depend on the session
    time zone and no text pattern is parsed per row. The fields are extracted outside any
    conditional branch, so Spark evaluates the shared regex match once per row.
    """
    second = _event_time_part(text, 18, 2)
    return F.try_make_timestamp(
        _event_time_part(text, 1, 4),
        _event_time_part(text, 6, 2),
        _event_time_part(text, 9, 2),
        _event_time_part(text, 12, 2),
        _event_time_part(text, 15, 2),
        F.when(second < 60, second),
        F.lit("UTC"),
    )


def date_key(text: Column, parsed: Column) -> Column:
    """yyyymmdd of a UTC event time as INT, taken from its text; NULL when it does not parse."""
    value = _event_time_part(text, 1, 4) * 10000 + _event_time_part(text, 6, 2) * 100 + _event_time_part(text, 9, 2)
    return F.when(parsed.isNotNull(), value)


def is_strict_event_time(text: Column) -> Column:
    """True for 'YYYY-MM-DD HH:MM:SS UTC' naming a real date and time."""
    return text.rlike(EVENT_TIME_STRICT) & parse_event_time(text).isNotNull()


def month_folder(path: Column) -> Column:
    """The monthly input of a shop file: the folder after 'shop/' ('2026-Oct')."""
    return F.regexp_extract(path, r"(^|/)shop/([^/]+)/", 2)
