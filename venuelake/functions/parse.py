"""Column expressions that read text leaves into typed values.

All of them are built-in Spark expressions (no Python UDF), so they stay in
whole-stage code generation. Invalid text yields null rather than an error,
which keeps one bad value in a superseded record from failing a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_BOOLEAN_TEXT = r"(?i)^(true|false|t|f|yes|no|y|n|1|0)\z"
# date, 'T' or one space, time, optional fraction, optional Z or +hh:mm
_INSTANT_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces (U+0020) only, at both ends; tabs stay."""
    return F.btrim(_col(c), F.lit(" "))


def to_bigint(c: Column | str, trim: bool = True) -> Column:
    """Base-10 64-bit integer text (``"07"`` is 7); other text gives null."""
    text = trim_spaces(c) if trim else _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Decimal text to double; locale forms such as ``"69,900"`` give null."""
    text = _col(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def to_boolean(c: Column | str) -> Column:
    """true/false text in any case, also t/f, yes/no, y/n, 1/0; else null."""
    text = _col(c)
    return F.when(text.rlike(_BOOLEAN_TEXT), text.try_cast("boolean"))


def to_instant(c: Column | str) -> Column:
    """ISO-8601 instant text to a timestamp; text without an offset is UTC."""
    text = _col(c)
    date_part = F.regexp_extract(text, _INSTANT_TEXT, 1)
    time_part = F.regexp_extract(text, _INSTANT_TEXT, 2)
    zone_part = F.regexp_extract(text, _INSTANT_TEXT, 4)
    normalised = F.concat(
        date_part,
        F.lit("T"),
        time_part,
        F.when(zone_part == "", F.lit("Z")).otherwise(zone_part),
    )
    return F.when(text.rlike(_INSTANT_TEXT), normalised.try_cast("timestamp"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``. Requires a UTC session zone."""
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def run_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The DATE of the run-date partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Fraction as DOUBLE; null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
