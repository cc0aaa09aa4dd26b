"""Next year's affordability, by the forecasting rule that did best on past years.

Each yearly series tries three simple rules on its own past: every year is forecast
from the years before it, and the rule with the smallest error is used for the year
to come. A series has one value per year, so one task forecasts it whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans.observations import annual_wages, national_annual_prices
from wagebasket.sources.tables import Sources, materialize

EARLIER_YEARS = 3


def last(years: np.ndarray, values: np.ndarray, year: int) -> float:
    return float(values[-1])


def growth(years: np.ndarray, values: np.ndarray, year: int) -> float:
    """The mean growth from the first to the last value goes on."""
    return float(values[-1] * (values[-1] / values[0]) ** ((year - years[-1]) / (years[-1] - years[0])))


def trend(years: np.ndarray, values: np.ndarray, year: int) -> float:
    """The least-squares line over all values."""
    x = years - years.mean()
    return float(values.mean() + (x @ values) / (x @ x) * (year - years.mean()))


RULES: dict[str, Callable[[np.ndarray, np.ndarray, int], float]] = {"last": last, "growth": growth, "trend": trend}


def best_forecast(years: Sequence[int], values: Sequence[float], year: int) -> tuple[float, str, float | None]:
    """Forecast for ``year``, the rule used and its mean error in percent; without a year to test, the last value."""
    years, values = np.asarray(years, float), np.asarray(values, float)
    tested = range(EARLIER_YEARS, len(years))
    if not tested:
        return last(years, values, year), "last", None
    errors = {name: float(np.mean([abs(rule(years[:i], values[:i], years[i]) - values[i]) / values[i] * 100 for i in tested]))
              for name, rule in RULES.items()}
    name = min(errors, key=errors.get)
    return RULES[name](years, values, year), name, errors[name]


def forecasts(series: DataFrame) -> DataFrame:
    """forecast, rule and error_pct per code of ``series`` (code, year, value), for the year after its latest in any series."""
    series = series.where("value > 0 AND year IS NOT NULL")
    ahead = series.agg((F.max("year") + 1).alias("ahead"))

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        ahead = int(rows["ahead"].iloc[0])
        forecast, rule, error = best_forecast(rows["year"].tolist(), rows["value"].tolist(), ahead)
        return pd.DataFrame({"code": [rows["code"].iloc[0]], "year": [ahead], "forecast": [forecast], "rule": [rule],
                             "error_pct": pd.Series([error], dtype="float64")})

    return series.join(F.broadcast(ahead)).groupBy("code").applyInPandas(
        one, "code string, year int, forecast double, rule string, error_pct double")


def affordability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many units of each food next year's mean wage will buy, with the rules used and their past errors."""
    src = Sources(spark, data_dir)
    prices = national_annual_prices(src.food_prices, src.food_categories) \
        .select(F.col("food_code").cast("string").alias("code"), "year", F.col("avg_price").alias("value"))
    wages = annual_wages(src.payroll, src.industry_branches).groupBy("year").agg(F.avg("avg_wage").alias("value")) \
        .select(F.lit("wage").alias("code"), "year", "value")
    found = materialize(forecasts(materialize(prices.unionByName(wages), "yearly-series")), "forecasts")
    wage = found.where("code = 'wage'").select("year", F.col("forecast").alias("wage"), F.col("rule").alias("wage_rule"),
                                               F.col("error_pct").alias("wage_error_pct"))
    units = F.when((F.col("price") > 0) & (F.col("wage") > 0), F.col("wage") / F.col("price"))
    return found.where("code <> 'wage'").withColumnsRenamed({"forecast": "price", "rule": "price_rule", "error_pct": "price_error_pct"}) \
        .join(wage, "year", "left").select(F.col("code").cast("int").alias("food_code"), "year", "price", "price_rule",
                                           "price_error_pct", "wage", "wage_rule", "wage_error_pct", units.alias("units"))
