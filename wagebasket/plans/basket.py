"""What the monthly food basket costs, and how much of it wages buy.

The basket lists amounts eaten per month; the panel holds prices per pack. Both
are brought to one unit, and a year without a price of a food borrows the price
of the nearest earlier year, or else of the nearest later one. Everything here
works on the stored panel, whose size is bounded by the lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import ratio
from wagebasket.plans.panel import HOME_COUNTRY, build_panel, panel_years
from wagebasket.sources.tables import Sources, materialize

ITEM = ["food_code", "food_name", "packs"]


def _unit(c: str) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _small_unit(c: str) -> Column:
    unit = _unit(c)
    return F.when(unit == "kg", "g").when(unit == "l", "ml").otherwise(unit)


def _in_small_unit(amount: str, c: str) -> Column:
    return F.col(amount) * F.when(_unit(c).isin("kg", "l"), 1000.0).otherwise(1.0)


def basket_items(panel: DataFrame, basket: DataFrame) -> DataFrame:
    """Packs of each food eaten per month: food_code, food_name, packs.

    Items without a positive amount, or counted in a unit that the pack's unit
    does not convert to, are left out.
    """
    packs = panel.where(F.col("unit_size") > 0).select("food_code", "food_name", "unit_size", "unit").distinct()
    eaten = basket.where(F.col("quantity") > 0).select(
        F.col("category_code").alias("food_code"), "quantity", F.col("unit").alias("eaten_unit"))
    return packs.join(eaten, "food_code").where(_small_unit("unit") == _small_unit("eaten_unit")).select(
        "food_code", "food_name",
        (_in_small_unit("quantity", "eaten_unit") / _in_small_unit("unit_size", "unit")).alias("packs"))


def standing_prices(panel: DataFrame) -> DataFrame:
    """A positive price of each food for every panel year: food_code, year, price, price_year.

    Each known price holds until the year before the next one; the first also
    covers the years before it.
    """
    series = panel.select("food_code", "year", "avg_price").distinct()
    # the annual series has one row per food and year, so one task can hold it
    everything = Window.partitionBy()
    known = series.withColumn("first_year", F.min("year").over(everything)) \
        .withColumn("last_year", F.max("year").over(everything)).where(F.col("avg_price") > 0)
    by_food = Window.partitionBy("food_code").orderBy("year")
    begin = F.when(F.lag("year").over(by_food).isNull(), F.col("first_year")).otherwise(F.col("year"))
    end = F.coalesce(F.lead("year").over(by_food) - 1, F.col("last_year"))
    return known.select("food_code", F.col("avg_price").alias("price"), F.col("year").alias("price_year"),
                        begin.alias("begin"), end.alias("end")) \
        .select("food_code", "price", "price_year", F.explode(F.sequence("begin", "end")).alias("year")) \
        .join(panel_years(panel), "year")


def item_costs(panel: DataFrame, basket: DataFrame) -> DataFrame:
    """Monthly cost of each basket item in every panel year."""
    return basket_items(panel, basket).join(standing_prices(panel), "food_code") \
        .select(*ITEM, "year", "price_year", (F.col("price") * F.col("packs")).alias("cost"))


def basket_affordability(panel: DataFrame, basket: DataFrame) -> DataFrame:
    """Cost of the basket and how many of it the mean wage buys, per panel year."""
    wages = panel.select("year", "industry_code", "avg_wage").distinct() \
        .groupBy("year").agg(F.avg("avg_wage").alias("mean_wage"))
    costs = item_costs(panel, basket).groupBy("year").agg(
        F.count("*").alias("n_items"), F.count_if(F.col("price_year") != F.col("year")).alias("n_stand_in"),
        F.sum("cost").alias("basket_cost"))
    baskets = ratio("mean_wage", "basket_cost")
    return wages.join(costs, "year", "left").select(
        "year", F.coalesce("n_items", F.lit(0)).alias("n_items"), F.coalesce("n_stand_in", F.lit(0)).alias("n_stand_in"),
        "basket_cost", "mean_wage", F.ceil(baskets).cast("long").alias("baskets"), baskets.alias("baskets_exact"))


def cost_drivers(panel: DataFrame, basket: DataFrame) -> DataFrame:
    """Each item's part in the change of the basket's cost between consecutive panel years."""
    by_item = Window.partitionBy(*ITEM).orderBy("year")
    costs = item_costs(panel, basket) \
        .withColumn("basket_cost", F.sum("cost").over(Window.partitionBy("year"))) \
        .withColumn("year_to", F.lead("year").over(by_item)).withColumn("cost_to", F.lead("cost").over(by_item))
    return costs.where(F.col("year_to") == F.col("year") + 1).select(
        "food_code", "food_name", F.col("year").alias("year_from"), "year_to", F.col("cost").alias("cost_from"), "cost_to",
        (F.col("cost") / F.col("basket_cost") * 100).alias("share_pct"),
        ((F.col("cost_to") - F.col("cost")) / F.col("basket_cost") * 100).alias("contribution_pp"))


def food_basket_affordability(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """How many monthly food baskets the mean wage buys in each panel year."""
    src = Sources(spark, data_dir)
    return basket_affordability(materialize(build_panel(src, country), "panel"), src.food_basket)


def basket_cost_drivers(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Which foods drove each year's change in the cost of the food basket."""
    src = Sources(spark, data_dir)
    return cost_drivers(materialize(build_panel(src, country), "panel"), src.food_basket)
