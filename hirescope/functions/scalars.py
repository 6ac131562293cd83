"""Scalar column expressions: casts, dates and rounded ratios.

All of them are built from `pyspark.sql.functions`, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def float_to_long(c: Column | str) -> Column:
    """Round a float half away from zero and cast it to a long; NULL stays NULL."""
    return F.round(_col(c).cast("double"), 0).cast("long")


def float_to_bool(c: Column | str) -> Column:
    """Round a float flag, then nonzero is true, zero false and NULL stays NULL."""
    return float_to_long(c).cast("boolean")


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Instant of float epoch milliseconds (rounded half away from zero)."""
    return F.timestamp_millis(float_to_long(c))


def epoch_millis_to_date(c: Column | str) -> Column:
    """UTC calendar date of float epoch milliseconds.

    Epoch-day arithmetic keeps the result independent of the session time zone.
    """
    return F.date_from_unix_date(F.floor(float_to_long(c) / F.lit(MILLIS_PER_DAY)).cast("int"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from start to end as a long; negative or NULL allowed."""
    return F.datediff(_col(end), _col(start)).cast("long")


def percent(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """num / den * 100 in doubles, divided before multiplying, rounded half away
    from zero; NULL when the denominator is 0 or NULL."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.round(ratio * F.lit(100.0), digits)


def rounded_mean(c: Column | str, digits: int = 1) -> Column:
    """Mean of the non-NULL values rounded half away from zero; all NULL gives NULL."""
    return F.round(F.avg(_col(c).cast("double")), digits)


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is true; false and NULL add nothing."""
    return F.count_if(predicate)


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(c)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def survey_year_from_file(c: Column | str) -> Column:
    """Four-digit year inside a survey file name such as survey_2023.csv."""
    return F.regexp_extract(_col(c), r"(\d{4})", 1).cast("long")
