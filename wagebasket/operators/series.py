"""Operators on yearly series: consecutive-year pairs, first and last values,
and least-squares trends.

A yearly series is a DataFrame with key columns, an integer year and values.
These operators run on aggregated series (one row per key and year), whose
size is bounded by keys times years however large the raw facts grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_year_pairs(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    year: str = "year") -> DataFrame:
    """Pair each row with the row of the same keys in the following year.

    An equi-join on the keys and ``year + 1``, so a missing year is never
    bridged and keys that repeat within a year pair crosswise. Output columns:
    the keys, ``year_from``, ``year_to`` and ``<value>_from`` / ``<value>_to``.

    Both sides are projections of one filtered input and the year is matched
    null-safely (NULL years are removed first, so nothing else changes). The
    optimizer then infers the same filters for both sides, and the shuffle
    that builds the series runs once and is reused by the other side.
    """
    rows = df.where(F.col(year).isNotNull())
    before = rows.select(*keys, F.col(year).alias("year_from"),
                         *[F.col(v).alias(f"{v}_from") for v in values])
    after = rows.select(*[F.col(k).alias(f"_next_{k}") for k in keys],
                        (F.col(year) - 1).alias("_next_year_from"), F.col(year).alias("year_to"),
                        *[F.col(v).alias(f"{v}_to") for v in values])
    same = [F.col(k) == F.col(f"_next_{k}") for k in keys]
    same.append(F.col("year_from").eqNullSafe(F.col("_next_year_from")))
    on = same[0]
    for cond in same[1:]:
        on = on & cond
    return before.join(after, on, "inner").select(
        *keys, "year_from", *[f"{v}_from" for v in values], "year_to", *[f"{v}_to" for v in values])


def first_and_last(df: DataFrame, keys: Sequence[str], value: str,
                   year: str = "year") -> DataFrame:
    """Earliest and latest year with a non-null ``value`` per key, with those values.

    Expects one row per key and year. Output: the keys, ``first_year``,
    ``last_year``, ``<value>_first``, ``<value>_last``.
    """
    known = df.where(F.col(value).isNotNull())
    return known.groupBy(*keys).agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.min_by(value, year).alias(f"{value}_first"),
        F.max_by(value, year).alias(f"{value}_last"),
    )


def linear_trend(df: DataFrame, keys: Sequence[str], y: str, x: str = "year",
                 min_points: int = 3) -> DataFrame:
    """Ordinary least-squares fit ``y = intercept + slope * x`` per key.

    Uses Spark's regression aggregates, which merge partial co-moments across
    partitions. ``r_squared`` is NULL when every ``y`` is equal. Keys with
    fewer than ``min_points`` non-null points give no row.
    """
    pts = df.where(F.col(y).isNotNull() & F.col(x).isNotNull()) \
        .select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), F.col(x).alias("_xi"))
    fit = pts.groupBy(*keys).agg(
        F.count("*").alias("n_years"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("_r2"),
        F.var_pop("_y").alias("_var_y"),
        F.max("_xi").alias("last_year"),
    )
    return (fit.where(F.col("n_years") >= min_points)
            .withColumn("r_squared", F.when(F.col("_var_y") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("_r2")))
            .withColumn("forecast", F.col("intercept") + F.col("slope") * (F.col("last_year") + 1))
            .drop("_r2", "_var_y"))


def pearson(x: str, y: str, min_points: int = 3):
    """Aggregate columns for the Pearson correlation of ``x`` and ``y``.

    Returns ``(n, correlation)``: only rows where both are non-null count, and
    the correlation is NULL below ``min_points`` or for a constant side.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    n = F.count(xs)
    corr = F.when((n < min_points) | (F.var_pop(xs) == 0) | (F.var_pop(ys) == 0), F.lit(None).cast("double")) \
        .otherwise(F.corr(xs, ys))
    return n, corr
