"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they run inside whole-stage codegen and
give the same answer whatever the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point division that is NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def clip_lower(c: str | Column, lower: int = 0) -> Column:
    """Raise values below ``lower`` to ``lower``; NULL stays NULL.

    ``greatest(NULL, 0)`` would turn a missing value into 0, so this is a
    ``CASE`` on purpose.
    """
    c = col(c)
    return F.when(c < F.lit(lower), F.lit(lower).cast("long")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so comparisons treat it as missing."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def outside_band(c: str | Column, lo: float = -3.0, hi: float = 3.0) -> Column:
    """True when the value lies strictly above ``hi`` or strictly below ``lo``.

    Exactly ``lo`` or ``hi``, NULL and NaN all give False.
    """
    v = nan_to_null(c)
    return F.coalesce((v > F.lit(hi)) | (v < F.lit(lo)), F.lit(False))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def month_label(c: str | Column) -> Column:
    """The date's month as ``yyyy-MM``."""
    return F.date_format(col(c), "yyyy-MM")


def week_start(c: str | Column) -> Column:
    """The Monday that starts the date's week."""
    return F.date_trunc("week", col(c)).cast("date")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    day = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def clamp(c: str | Column, lo: int, hi: int) -> Column:
    """Limit a value to ``lo..hi``; NULL stays NULL."""
    c = col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def numeric_text_to_long(c: str | Column) -> Column:
    """Integer value of a number held as text, truncated toward zero.

    ``"5"``, ``"7.0"`` and ``"2.7"`` give 5, 7 and 2; anything that is not a
    number gives NULL.  Going through a wide decimal keeps fractions that a
    direct cast to an integer type would reject.
    """
    return col(c).try_cast("decimal(38,9)").try_cast("long")


def format_thousands(c: str | Column) -> Column:
    """Truncate toward zero and write with a comma every three digits: 1234.7 -> '1,234'."""
    whole = col(c).try_cast("long")
    return F.when(whole.isNotNull(), F.format_number(whole, 0))
