"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money: every amount as a decimal of cents, so sums are exact.
MONEY = "decimal(18,2)"


def ntz(value: dt.date | dt.datetime) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of the session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def year_month(year: str | Column = "pickup_year", month: str | Column = "pickup_month") -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%04d-%02d", F.col(year) if isinstance(year, str) else year,
                           F.col(month) if isinstance(month, str) else month)


def money_total(column: str) -> Column:
    """Sum of a money column rounded half up to cents, summed exactly; only nulls are skipped."""
    return exact_aggregate(F.sum, F.col(column), MONEY, 2)


def exact_aggregate(aggregate, values: Column, kind: str, digits: int) -> Column:
    """A sum or mean over decimals of type ``kind``, rounded half up.

    Where a value has no such decimal (NaN, infinity, or too large), all values
    of the group are aggregated as doubles instead, so that none is left out.
    """
    exact = values.try_cast(kind)
    return (F.when(F.count(exact) == F.count(values), F.round(aggregate(exact), digits).cast("double"))
            .otherwise(F.round(aggregate(values), digits)))


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, computed exactly in integers.

    Null when ``whole`` is 0 or null. Both inputs are non-negative counts.
    """
    scale = 10 ** digits
    num = part.cast("long") * F.lit(200 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    # (num - num mod den) is an exact multiple of den, so the quotient is a whole number.
    quotient = F.round((num - F.pmod(num, den)) / den)
    return F.when(whole > 0, quotient / F.lit(float(scale)))


def safe_ratio_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` unrounded, null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null for fewer than two pairs or a constant side, where Spark's ``corr``
    would raise a division by zero.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def hour_start(column: str) -> Column:
    """The wall-clock start of the hour of a TIMESTAMP_NTZ value."""
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def seconds_between(start: str, end: str) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return micros.cast("double") / F.lit(1_000_000.0)
