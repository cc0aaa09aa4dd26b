"""The two fact inputs reduced to their annual series.

* Food prices: weekly observations; re-delivered copies share ``obs_id`` and
  every column, so distinct observations are distinct rows. National prices
  have a NULL region. The year is the UTC calendar year of ``date_from``.
* Payroll: quarterly reports per industry; every row counts, corrections
  included. The wage is value type 5958 with calculation 100 by default.

These are the only steps that touch the large fact tables. Each is one scan
with pushed-down filters and pruned columns, one shuffle that removes copies
(keyed by observation, so a hot food spreads over all tasks), and a small
partial-then-final aggregation. Lookups join after aggregation, where both
sides are small and Spark's size-checked broadcast applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.functions.expressions import exact_mean, utc_month, utc_year

WAGE_VALUE_TYPE = 5958
HEADCOUNT_VALUE_TYPE = 4411
PER_HEAD = 100
PER_FTE = 210


def known_foods(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("code").alias("food_code"))


def known_industries(industries: DataFrame) -> DataFrame:
    return industries.select(F.col("code").alias("industry_code"))


def distinct_observations(prices: DataFrame, categories: DataFrame, *, national_only: bool,
                          with_month: bool = False) -> DataFrame:
    """Distinct observations of known foods: obs_id, food_code, year, value.

    ``national_only`` keeps rows with a NULL region. Copies are removed by a
    distinct over the few columns needed, which Spark runs as a partial
    aggregate before the shuffle, so most copies never cross the network.
    """
    rows = prices.where(F.col("category_code").isNotNull())
    if national_only:
        rows = rows.where(F.col("region_code").isNull())
    cols = [F.col("obs_id"), F.col("category_code").alias("food_code"), utc_year("date_from").alias("year")]
    if with_month:
        cols.append(utc_month("date_from").alias("month"))
    cols.append(F.col("value"))
    return rows.select(*cols).distinct().join(known_foods(categories), "food_code", "left_semi")


def national_annual_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """P(f, y): mean non-null national value per food and year.

    Output: food_code, year, avg_price (NULL if all values are NULL) and
    n_obs (distinct national observations, NULL values included).
    """
    obs = distinct_observations(prices, categories, national_only=True)
    return obs.groupBy("food_code", "year").agg(
        exact_mean("value").alias("avg_price"),
        F.count("*").alias("n_obs"),
    )


def wage_reports(payroll: DataFrame, industries: DataFrame, value_type: int = WAGE_VALUE_TYPE,
                 calculation: int = PER_HEAD) -> DataFrame:
    """Payroll rows of one value type and calculation with an exactly known industry."""
    rows = payroll.where((F.col("value_type_code") == value_type)
                         & (F.col("calculation_code") == calculation)
                         & F.col("industry_branch_code").isNotNull())
    return rows.withColumnRenamed("industry_branch_code", "industry_code") \
        .join(known_industries(industries), "industry_code", "left_semi")


def annual_wages(payroll: DataFrame, industries: DataFrame, value_type: int = WAGE_VALUE_TYPE,
                 calculation: int = PER_HEAD) -> DataFrame:
    """W(i, y): mean non-null value per industry and year.

    Output: industry_code, year, avg_wage (NULL if all values are NULL) and
    n_reports (rows counted).
    """
    rows = wage_reports(payroll, industries, value_type, calculation)
    return rows.groupBy("industry_code", F.col("payroll_year").alias("year")).agg(
        exact_mean("value").alias("avg_wage"),
        F.count("*").alias("n_reports"),
    )
