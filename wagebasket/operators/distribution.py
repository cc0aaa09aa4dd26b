"""Exact order statistics and per-group sampling without gathering a group.

A hot group (one food may hold a large share of all observations) must not be
pulled into one task. Exact medians therefore work on a value histogram: rows
are first counted per (group, value) with map-side partial aggregation, and
only the histogram, whose size is bounded by the number of distinct values and
not by the number of rows, is ordered within the group. Sampling ranks rows by
a seeded hash in salted sub-groups before ranking the survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows per group and value, with running counts over the non-null values.

    Output: the keys, ``value``, ``cnt``, ``cum`` (non-null rows at or below
    the value) and ``n`` (non-null rows of the group). A NULL value is its own
    bucket, so groups whose values are all NULL keep a row (with ``n`` 0).
    With ``weight``, each input row stands for that many rows (a histogram can
    be re-bucketed this way without going back to the rows).
    """
    count = F.sum(weight) if weight else F.count("*")
    hist = df.groupBy(*keys, F.col(value).alias("value")).agg(count.cast("long").alias("cnt"))
    known = F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return hist.withColumn("cum", F.sum(known).over(ordered)).withColumn("n", F.sum(known).over(whole))


def _value_at_rank(rank: Column) -> Column:
    """Smallest non-null value whose running count reaches ``rank`` (use inside agg)."""
    return F.min(F.when(F.col("value").isNotNull() & (F.col("cum") >= rank), F.col("value")))


def median_of_histogram(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact median per group from :func:`value_histogram` output.

    The middle value, or the mean of the two middle values for an even count.
    Output: the keys, ``n_values`` and ``median`` (double, NULL for no values).
    """
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1
    return hist.groupBy(*keys).agg(
        F.max("n").alias("n_values"),
        ((_value_at_rank(lower).cast("double") + _value_at_rank(upper).cast("double")) / 2).alias("median"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of non-null ``value`` per group (see :func:`median_of_histogram`)."""
    return median_of_histogram(value_histogram(df, keys, value), keys)


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Lower middle value of non-null ``value`` per group (no averaging)."""
    hist = value_histogram(df, keys, value)
    lower = F.floor((F.col("n") + 1) / 2)
    return hist.groupBy(*keys).agg(F.max("n").alias("n_values"), _value_at_rank(lower).alias("median"))


def sample_per_group(df: DataFrame, keys: Sequence[str], row_id: str, n: int, seed: int,
                     salt_buckets: int = 64) -> DataFrame:
    """Exactly ``min(n, size)`` rows of each group, every subset equally likely.

    Each row gets a seeded 64-bit hash of its id as a random key; the ``n``
    smallest keys of a group are a uniform sample without replacement, and the
    same seed picks the same rows. Rows are first thinned to ``n`` per
    (group, salt bucket), so a hot group is ranked by many tasks in parallel;
    only ``n * salt_buckets`` rows per group reach the final ranking. Rows must
    be unique by ``row_id``.
    """
    rand_key = F.xxhash64(F.lit(seed), F.col(row_id))
    salt = F.pmod(F.xxhash64(F.col(row_id), F.lit(seed), F.lit("salt")), F.lit(salt_buckets))
    keyed = df.withColumn("_rk", rand_key).withColumn("_salt", salt)
    by_bucket = Window.partitionBy(*keys, "_salt").orderBy("_rk", row_id)
    thinned = keyed.withColumn("_pos", F.row_number().over(by_bucket)).where(F.col("_pos") <= n)
    by_group = Window.partitionBy(*keys).orderBy("_rk", row_id)
    return (thinned.withColumn("_pos", F.row_number().over(by_group)).where(F.col("_pos") <= n)
            .drop("_rk", "_salt", "_pos"))
