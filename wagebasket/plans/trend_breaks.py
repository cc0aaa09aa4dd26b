"""Date the breaks in the trends of food prices and wages.

The logarithm of a series is cut into runs, each following a straight line of its
own. Dynamic programming over all cuts finds the best one exactly: it weighs how
closely the lines fit against a price for every run, which grows with the noise
of the series. Facts are aggregated to monthly and quarterly series by Spark; one
series, bounded by the calendar, is cut in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans.prices import monthly_series, seasonal_index
from wagebasket.plans.sensitivity import well_typed_prices
from wagebasket.plans.wages import quarterly_wages
from wagebasket.sources.tables import Sources, materialize

SHORTEST = {"wage": 8, "price": 24}
ROUNDING = 1e-12


def cut_into_runs(x: np.ndarray, v: np.ndarray, shortest: int, penalty: float = 3.0) -> list[tuple[int, int, float]]:
    """The cheapest cut of points in order into runs of at least ``shortest``: (first, end, slope) of each.

    A run costs the squared deviations from its least-squares line plus
    ``penalty`` * noise * ln(n), where the noise is half the mean squared
    difference of neighbours. Of equal cuts the one with fewest runs is taken.
    """
    n = len(v)
    if n < shortest:
        return []
    x, v = x - x.mean(), v - v.mean()
    price = penalty * np.log(n) * (np.mean(np.diff(v) ** 2) / 2 if n > 1 else 0.0)
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, v, x * x, x * v, v * v], axis=1)], axis=1)

    def moments(first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sx, sv, sxx, sxv, svv = sums[:, [end]] - sums[:, first]
        size = end - first
        return sxx - sx * sx / size, sxv - sx * sv / size, svv - sv * sv / size

    cost, runs, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        xx, xv, vv = moments(first, end)
        off = vv - np.divide(xv * xv, xx, out=np.zeros_like(xx), where=xx > 0)
        total = cost[first] + np.where(off < ROUNDING, 0, off) + price
        near = np.flatnonzero(total <= total.min() + ROUNDING)
        best = near[np.argmin(runs[near])]
        cost[end], runs[end], before[end] = total[best], runs[best] + 1, best
    out, end = [], n
    while end:
        first = int(before[end])
        xx, xv, _ = moments(np.array([first]), end)
        out.append((first, end, float(xv[0] / xx[0]) if xx[0] > 0 else 0.0))
        end = first
    return out[::-1]


def trend_runs(series: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Runs of every series of ``series`` (kind, code, period, x in years, value above 0).

    Returns kind, code, run (from 1), first_period, last_period, n_points and
    growth_pct, the run's growth per year. Series shorter than one run give no row.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        kind, code, period = rows["kind"].iloc[0], rows["code"].iloc[0], rows["period"].tolist()
        found = cut_into_runs(rows["x"].to_numpy(), np.log(rows["value"].to_numpy()), SHORTEST[kind], penalty)
        return pd.DataFrame([(kind, code, i, period[a], period[b - 1], b - a, 100 * float(np.expm1(slope)))
                             for i, (a, b, slope) in enumerate(found, 1)], columns=columns)

    schema = "kind string, code string, run int, first_period date, last_period date, n_points long, growth_pct double"
    columns = [c.split()[0] for c in schema.split(", ")]
    return series.groupBy("kind", "code").applyInPandas(cut, schema)


def price_and_wage_trend_breaks(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    """When each food's seasonally adjusted price and each industry's wage left its trend, and the growth between."""
    src = Sources(spark, data_dir)
    monthly = materialize(monthly_series(well_typed_prices(spark, data_dir), src.food_categories), "monthly-prices")
    adjusted = monthly.join(seasonal_index(monthly), ["food_code", "month"])
    prices = adjusted.select(
        F.lit("price").alias("kind"), F.col("food_code").cast("string").alias("code"), F.make_date("year", "month", F.lit(1)).alias("period"),
        (F.col("year") + (F.col("month") - 1) / 12).alias("x"), (F.col("avg_price") / F.col("seasonal_index")).alias("value"))
    wages = quarterly_wages(src.payroll, src.industry_branches).where(F.col("quarter").between(1, 4)).select(
        F.lit("wage").alias("kind"), F.col("industry_code").alias("code"),
        F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1)).alias("period"),
        (F.col("year") + (F.col("quarter") - 1) / 4).alias("x"), F.col("avg_wage").alias("value"))
    return trend_runs(prices.unionByName(wages).where("value > 0 AND period IS NOT NULL"), penalty)
