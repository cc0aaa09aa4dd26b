"""Scalar and aggregate expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """Calendar month (1-12) of an instant in UTC."""
    return F.month(utc_date(ts))


def round2(x: Column | str) -> Column:
    """Round a double to 2 decimals, halves away from zero.

    Scaling first and rounding to a whole number avoids the decimal-string
    shortcut that makes ``round(1.005, 2)`` give 1.01 for a double that is
    really 1.00499...
    """
    return F.round(_col(x) * F.lit(100.0)) / F.lit(100.0)


def round0(x: Column | str) -> Column:
    """Round a double to a whole number, halves away from zero."""
    return F.round(_col(x)).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when ``den`` is zero or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def growth_pct(old: Column | str, new: Column | str) -> Column:
    """Change from ``old`` to ``new`` as a percentage of ``old``.

    Evaluated as ``(new - old) / old * 100`` in that order; NULL when ``old``
    is zero or either side is NULL.
    """
    return ratio(_col(new) - _col(old), old) * F.lit(100.0)


def growth_pct_of_current(old: Column | str, new: Column | str) -> Column:
    """Change from ``old`` to ``new`` as a percentage of ``new``."""
    return ratio(_col(new) - _col(old), new) * F.lit(100.0)


def exact_mean(x: Column | str) -> Column:
    """Mean of non-null values, NULL for none, independent of row order.

    For decimals the sum is exact, so the double result is the same however
    the rows are partitioned.
    """
    return ratio(F.sum(_col(x)), F.count(_col(x)))


def equals_ignoring_case(c: Column | str, text: str) -> Column:
    return F.lower(_col(c)) == F.lower(F.lit(text))


def in_ignoring_case(c: Column | str, texts: list[str]) -> Column:
    return F.lower(_col(c)).isin([t.lower() for t in texts])


def round_half_away_ratio(num: Column | str, den: Column | str) -> Column:
    """Whole number nearest to ``num / den`` for longs, halves away from zero.

    Pure integer arithmetic, so a mean of hundredths that lands exactly on a
    half rounds the same on every engine.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d == 0, F.lit(None)).otherwise(F.signum(n).cast("long") * magnitude)
