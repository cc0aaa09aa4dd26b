"""One price index over all regions and years, although not every food is priced everywhere.

The logarithm of a price is explained by an effect of its area and year and an
effect of its food, by least squares over all prices. Area effects follow from the
food effects as means, so only the food effects have to be solved for: a system
with one equation per food, summed up by Spark from foods priced in the same area
and year. Its size is bounded by the food lookup, however many prices there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans.observations import national_annual_prices
from wagebasket.plans.prices import regional_series
from wagebasket.sources.tables import Sources, materialize

NATIONAL = "national"


def food_effects(prices: DataFrame, base_foods: list[int]) -> list[tuple[int, float]]:
    """Least-squares food effects, for the foods that shared areas and years link to ``base_foods``.

    ``prices`` holds area, year, food_code and level (log price).
    """
    cells = prices.groupBy("area", "year").agg(F.avg("level").alias("mean"), F.count("*").alias("n"))
    rows = materialize(prices.join(cells, ["area", "year"]), "price-levels")
    other = rows.select("area", "year", F.col("food_code").alias("other_code"))
    shared = rows.join(other, ["area", "year"]).groupBy("food_code", "other_code").agg(F.sum(1 / F.col("n")).alias("weight")).collect()
    own = rows.groupBy("food_code").agg(F.count("*").alias("n"), F.sum(F.col("level") - F.col("mean")).alias("excess")).collect()
    place = {r.food_code: i for i, r in enumerate(own)}
    system = np.diag([float(r.n) for r in own])
    linked = np.eye(len(own), dtype=bool)
    for r in shared:
        system[place[r.food_code], place[r.other_code]] -= r.weight
        linked[place[r.food_code], place[r.other_code]] = True
    reached = np.isin([r.food_code for r in own], base_foods)
    while (wider := linked[reached].any(axis=0)).sum() > reached.sum():
        reached = wider
    effects = np.linalg.lstsq(system[np.ix_(reached, reached)], np.array([r.excess for r in own])[reached], rcond=None)[0]
    return [(r.food_code, float(e)) for r, e in zip([r for r, there in zip(own, reached) if there], effects)]


def price_parities(prices: DataFrame, base_year: int | None = None) -> DataFrame:
    """area, year, n_foods and price_index (national ``base_year`` = 100) from area, year, food_code and avg_price above 0.

    The base year defaults to the earliest with a national price. The index is
    null where no chain of shared foods links an area and year to the base.
    """
    prices = materialize(prices.where("avg_price > 0 AND year IS NOT NULL").select(
        "area", "year", "food_code", F.log("avg_price").alias("level")), "area-prices")
    counts = prices.groupBy("area", "year").agg(F.count("*").alias("n_foods"))
    national = prices.where(F.col("area") == NATIONAL)
    base_year = national.agg(F.min("year")).first()[0] if base_year is None else base_year
    base_foods = [r.food_code for r in national.where(F.col("year") == F.lit(base_year)).select("food_code").distinct().collect()]
    if not base_foods:
        return counts.withColumn("price_index", F.lit(None).cast("double"))
    effects = prices.sparkSession.createDataFrame(food_effects(prices, base_foods), "food_code int, effect double")
    areas = materialize(prices.join(effects, "food_code").groupBy("area", "year").agg(
        F.avg(F.col("level") - F.col("effect")).alias("level")), "area-levels")
    base = areas.where((F.col("area") == NATIONAL) & (F.col("year") == base_year)).first().level
    return counts.join(areas, ["area", "year"], "left").select("area", "year", "n_foods",
                                                               (100 * F.exp(F.col("level") - base)).alias("price_index"))


def regional_price_parities(spark: SparkSession, data_dir: str, base_year: int | None = None) -> DataFrame:
    """Food price level of every region and of the country in every year, on one scale."""
    src = Sources(spark, data_dir)
    regional = regional_series(src.food_prices, src.food_categories, src.price_regions) \
        .select(F.col("region_code").alias("area"), "year", "food_code", "avg_price")
    national = national_annual_prices(src.food_prices, src.food_categories) \
        .select(F.lit(NATIONAL).alias("area"), "year", "food_code", "avg_price")
    return price_parities(regional.unionByName(national), base_year)
