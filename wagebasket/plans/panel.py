"""The yearly affordability panel and the annual series behind it.

The panel pairs every food's national annual price with every industry's
annual wage within a year, and attaches the home country's GDP. A year enters
only when it has a price row, a wage row and a home-country economies row.
Its size is years x foods x industries, bounded by the lookups, so everything
downstream of it is cheap; the fact tables are read once, in the two
aggregations of :mod:`wagebasket.plans.observations`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import equals_ignoring_case
from wagebasket.plans.observations import annual_wages, national_annual_prices
from wagebasket.sources.tables import Sources, replace_table, table_root

HOME_COUNTRY = "Varnesia"

PANEL_COLUMNS = ["year", "gdp", "food_code", "food_name", "avg_price", "unit_size", "unit",
                 "avg_wage", "industry_code", "industry_name"]


def home_gdp(economies: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """One row per year with a home-country economies row; gdp = largest non-null."""
    home = economies.where(equals_ignoring_case("country", country))
    return home.groupBy("year").agg(F.max("gdp").alias("gdp"))


def annual_food_price_table(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """P(f, y) with the food's name, pack size and unit as stored."""
    p = national_annual_prices(prices, categories)
    names = categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"),
                              F.col("price_value").alias("unit_size"), F.col("price_unit").alias("unit"))
    return p.join(names, "food_code").select("year", "food_code", "food_name", "unit_size", "unit", "avg_price")


def annual_wage_table(payroll: DataFrame, industries: DataFrame, value_type: int = 5958,
                      calculation: int = 100) -> DataFrame:
    """W(i, y) with the industry's name as stored."""
    w = annual_wages(payroll, industries, value_type, calculation)
    names = industries.select(F.col("code").alias("industry_code"), F.col("name").alias("industry_name"))
    return w.join(names, "industry_code").select("year", "industry_code", "industry_name", "avg_wage")


def panel_from_series(prices_by_year: DataFrame, wages_by_year: DataFrame, gdp_by_year: DataFrame) -> DataFrame:
    """Join the annual price, wage and GDP series on year into the panel.

    Inner joins on year: each price row meets each wage row of its year, and
    a year missing from any input drops out. All three sides are aggregates,
    so adaptive execution broadcasts them from their measured size.
    """
    return (prices_by_year.join(wages_by_year, "year").join(gdp_by_year, "year")
            .select(*PANEL_COLUMNS))


def build_panel(src: Sources, country: str = HOME_COUNTRY, prices: DataFrame | None = None,
                payroll: DataFrame | None = None) -> DataFrame:
    """The panel as a lazy DataFrame; ``prices``/``payroll`` override the facts."""
    prices = src.food_prices if prices is None else prices
    payroll = src.payroll if payroll is None else payroll
    return panel_from_series(
        annual_food_price_table(prices, src.food_categories),
        annual_wage_table(payroll, src.industry_branches),
        home_gdp(src.economies, country),
    )


def panel_years(panel: DataFrame) -> DataFrame:
    return panel.select("year").distinct()


def annual_food_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean national price of each food per year, with name, pack size and unit."""
    src = Sources(spark, data_dir)
    return annual_food_price_table(src.food_prices, src.food_categories)


def annual_industry_wages(spark: SparkSession, data_dir: str, value_type: int = 5958,
                          calculation: int = 100) -> DataFrame:
    """Mean wage of each industry per year for one value type and calculation."""
    src = Sources(spark, data_dir)
    return annual_wage_table(src.payroll, src.industry_branches, value_type, calculation)


def build_affordability_panel(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                              table_dir: str | None = None) -> DataFrame:
    """Build the panel and store it as a table, replacing any earlier one.

    Returns the stored table. A rerun after a stop rewrites the same table.
    """
    src = Sources(spark, data_dir)
    path = f"{table_root(spark, table_dir)}/affordability_panel"
    return replace_table(build_panel(src, country), path)


def panel_completeness(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Which years have prices, wages and home GDP, and so enter the panel."""
    src = Sources(spark, data_dir)
    foods = national_annual_prices(src.food_prices, src.food_categories) \
        .groupBy("year").agg(F.count("*").alias("n_foods"))
    inds = annual_wages(src.payroll, src.industry_branches) \
        .groupBy("year").agg(F.count("*").alias("n_industries"))
    home = src.economies.where(equals_ignoring_case("country", country)).groupBy("year") \
        .agg(F.lit(True).alias("has_home_row"), (F.count("gdp") > 0).alias("gdp_known"))
    out = foods.join(inds, "year", "full").join(home, "year", "full")
    return out.select(
        "year",
        F.coalesce("n_foods", F.lit(0)).cast("long").alias("n_foods"),
        F.coalesce("n_industries", F.lit(0)).cast("long").alias("n_industries"),
        F.coalesce("has_home_row", F.lit(False)).alias("has_home_row"),
        F.coalesce("gdp_known", F.lit(False)).alias("gdp_known"),
    ).withColumn("in_panel", (F.col("n_foods") > 0) & (F.col("n_industries") > 0) & F.col("has_home_row"))


def missing_series_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap years inside each food price series and each industry wage series.

    One pass over the series: each year is compared with the series' previous
    year, and the years between two present years are the missing ones. The
    window holds one series per partition key, one row per year.
    """
    src = Sources(spark, data_dir)
    foods = national_annual_prices(src.food_prices, src.food_categories).select(
        F.lit("food").alias("series_kind"), F.col("food_code").cast("string").alias("series_code"), "year")
    inds = annual_wages(src.payroll, src.industry_branches).select(
        F.lit("industry").alias("series_kind"), F.col("industry_code").alias("series_code"), "year")
    years = foods.unionByName(inds).where(F.col("year").isNotNull())
    by_series = Window.partitionBy("series_kind", "series_code").orderBy("year")
    steps = years.withColumn("_prev", F.lag("year").over(by_series)).where(F.col("year") - F.col("_prev") > 1)
    return steps.select("series_kind", "series_code",
                        F.explode(F.sequence(F.col("_prev") + 1, F.col("year") - 1)).alias("missing_year"))
