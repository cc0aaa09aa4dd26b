"""How sure the link between GDP growth and wages or prices is: a moving-block bootstrap.

The study has some twenty years of growth rates, and neighbouring years resemble
each other. Resampling runs of neighbouring years keeps that resemblance, so the
spread of the resampled correlations shows how far the measured one can be trusted.
Resamples are drawn in numbered lots from the seed alone, so the result doesn't
depend on how the work is spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans.panel import HOME_COUNTRY
from wagebasket.plans.questions import growth_pairs, next_year_effect, stored_summary
from wagebasket.sources.tables import materialize

LOT = 5000


def resampled_correlations(x: np.ndarray, y: np.ndarray, block_len: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Correlations of ``draws`` resamples of the pairs (x, y), joined from runs of ``block_len`` neighbours.

    Resamples with a constant side are left out.
    """
    n = len(x)
    block_len = min(block_len, n)
    starts = rng.integers(0, n - block_len + 1, (draws, -(-n // block_len)))
    rows = (starts[:, :, None] + np.arange(block_len)).reshape(draws, -1)[:, :n]
    a, b = x[rows], y[rows]
    varied = (a.max(axis=1) > a.min(axis=1)) & (b.max(axis=1) > b.min(axis=1))
    a, b = (s[varied] - s[varied].mean(axis=1, keepdims=True) for s in (a, b))
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def bootstrap_intervals(pairs: DataFrame, block_len: int = 3, draws: int = 100_000, seed: int = 1) -> DataFrame:
    """low, high (middle 95 % of resampled correlations) and share_positive per series and lag.

    ``pairs`` holds series, lag, year, x and y without nulls, one row per year.
    """
    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        key, rows = rows.iloc[0], rows.sort_values("year")
        rng = np.random.default_rng([seed, sum(key["series"].encode()), int(key["lag"]), int(key["lot"])])
        found = resampled_correlations(rows["x"].to_numpy(float), rows["y"].to_numpy(float), block_len, LOT, rng)
        return pd.DataFrame({"series": key["series"], "lag": key["lag"], "r": found})

    lots = pairs.withColumn("lot", F.explode(F.sequence(F.lit(1), F.lit(-(-draws // LOT)))))
    found = lots.groupBy("series", "lag", "lot").applyInPandas(draw, "series string, lag int, r double")
    bound = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY r)")
    return found.groupBy("series", "lag").agg(bound(0.025).alias("low"), bound(0.975).alias("high"),
                                              F.avg((F.col("r") > 0).cast("double")).alias("share_positive"))


def gdp_effect_confidence(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, block_len: int = 3,
                          seed: int = 1) -> DataFrame:
    """Confidence intervals for the correlations of GDP growth with wage and price growth, same and next year."""
    summary = stored_summary(spark, data_dir, country)
    pairs = growth_pairs(summary).where("x IS NOT NULL AND y IS NOT NULL")
    spread = materialize(bootstrap_intervals(pairs, block_len, seed=seed), "bootstrap")
    known = lambda c: F.when(F.col("correlation").isNotNull(), F.col(c)).alias(c)
    return next_year_effect(summary).join(spread, ["series", "lag"], "left").select(
        "series", "lag", "n_pairs", "correlation", *[known(c) for c in ("low", "high", "share_positive")])
