"""Column expressions that turn landed text cells into typed values.

All parsing is native Spark (regex shape checks, ``try_cast`` and
``try_make_timestamp_ntz``), so a bad value becomes NULL instead of failing
the job, and every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells that the CSV reader of the exports treats as missing (the pandas NA strings).
NA_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
             "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss'
TIMESTAMP_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
SECOND_TIMESTAMP_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(_col(c), F.lit(" \t"))


def is_empty_cell(c) -> Column:
    """NULL, blank after trimming spaces and tabs, or an NA token."""
    c = _col(c)
    return c.isNull() | (trim_blanks(c) == "") | c.isin(NA_TOKENS)


def blank_na_token(c) -> Column:
    """A NULL cell or one equal to an NA token becomes ''; other text is kept as is."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(NA_TOKENS), F.lit("")).otherwise(c)


def null_if_empty(c) -> Column:
    """NULL for an empty cell, else the cell."""
    return F.when(~is_empty_cell(c), _col(c))


def cell_or_empty(c) -> Column:
    """The cell as landed, with empty cells as ''."""
    c = _col(c)
    return F.when(is_empty_cell(c), F.lit("")).otherwise(c)


def parse_integer(c, type_name: str = "bigint") -> Column:
    """Optional sign and digits after trimming, within the type's range; else NULL."""
    t = trim_blanks(c)
    return F.when(~is_empty_cell(c) & t.rlike(INTEGER_SHAPE), t.try_cast(type_name))


def parse_decimal(c) -> Column:
    """Decimal with '.' and optional exponent after trimming, finite; else NULL."""
    t = trim_blanks(c)
    value = t.try_cast("double")
    ok = ~is_empty_cell(c) & t.rlike(DECIMAL_SHAPE) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def _timestamp_from_parts(parts: list[Column]) -> Column:
    y, mo, d, h, mi, s = parts
    ok = (s >= 0) & (s < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_timestamp(c, allow_date_only: bool = True) -> Column:
    """'yyyy-MM-dd HH:mm:ss', the same with 'T', or 'yyyy-MM-dd' (midnight); else NULL."""
    t = trim_blanks(c)
    shape = TIMESTAMP_SHAPE if allow_date_only else SECOND_TIMESTAMP_SHAPE
    groups = [F.regexp_extract(t, shape, i) for i in range(1, 7)]
    ints = [g.try_cast("int") for g in groups[:3]]
    clock = [F.coalesce(g.try_cast("int"), F.lit(0)) for g in groups[3:]]
    return F.when(~is_empty_cell(c) & t.rlike(shape), _timestamp_from_parts(ints + clock))


def parse_ingest_time(c) -> Column:
    """Ingest text 'yyyy-MM-dd HH:mm:ss' exactly; else NULL."""
    c = _col(c)
    groups = [F.regexp_extract(c, SECOND_TIMESTAMP_SHAPE, i).try_cast("int") for i in range(1, 7)]
    return F.when(c.rlike(SECOND_TIMESTAMP_SHAPE), _timestamp_from_parts(groups))


def time_tuple_to_timestamp(c) -> Column:
    """A time tuple (year, month, day, hour, minute, second, ...) to a timestamp.

    NULL when the list is NULL, has fewer than three parts, or its first six
    parts (absent hour, minute and second count as 0) are not a valid date and
    time with second below 60.  Weekday, yearday and dst parts are ignored.
    """
    c = _col(c)
    parts = [F.try_element_at(c, F.lit(i)) for i in range(1, 7)]
    parts = parts[:3] + [F.coalesce(p, F.lit(0)) for p in parts[3:]]
    return F.when(c.isNotNull() & (F.size(c) >= 3), _timestamp_from_parts(parts))


def date_key(c) -> Column:
    """Date or timestamp to the integer yyyyMMdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def completed_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of`` (2000-02-29 is 24 on 2025-02-28)."""
    return F.floor((date_key(as_of) - date_key(birth)) / 10000).cast("int")


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def quarter_start(c) -> Column:
    return F.trunc(_col(c), "quarter")
