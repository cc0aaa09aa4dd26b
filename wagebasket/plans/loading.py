"""Loading raw tables: validate every row, quarantine the bad ones with the
first rule they fail, and store a clean table.

Each loader writes two tables under the table root, both replaced whole on
every run: ``<name>`` (clean rows) and ``<name>_quarantine`` (rejected rows
with a ``reason``). Rules are checked in a fixed order and the reason is the
first one broken, so reruns give the same tables. Lookup checks are joins
against small lookups, which Spark broadcasts after checking their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import utc_year
from wagebasket.sources.schemas import ECONOMIES, FOOD_PRICES, PAYROLL
from wagebasket.sources.tables import Sources, replace_table, table_root


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is not true, NULL when all hold."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _flag(lookup: DataFrame, key: str, flag: str) -> DataFrame:
    return lookup.select(F.col(key), F.lit(True).alias(flag)).distinct()


def _store(spark: SparkSession, clean: DataFrame, rejected: DataFrame, name: str,
           table_dir: str | None) -> DataFrame:
    root = table_root(spark, table_dir)
    replace_table(rejected, f"{root}/{name}_quarantine")
    return replace_table(clean, f"{root}/{name}")


def validate_price_observations(prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: NULL when valid, else the first failed rule."""
    checked = prices.join(_flag(categories.withColumnRenamed("code", "category_code"), "category_code", "_cat"),
                          "category_code", "left") \
        .join(_flag(regions, "region_code", "_reg"), "region_code", "left")
    rules = [
        ("value_missing_or_not_positive", F.col("value").isNotNull() & (F.col("value") > 0)),
        ("unknown_category", F.col("_cat").isNotNull()),
        ("missing_date_from", F.col("date_from").isNotNull()),
        ("unknown_region", F.col("region_code").isNull() | F.col("_reg").isNotNull()),
    ]
    return checked.withColumn("reason", first_failed_rule(rules)).select(
        *[f.name for f in FOOD_PRICES.fields], "reason")


def load_price_observations(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Validate the price feed and store one clean row per observation, with its UTC year."""
    src = Sources(spark, data_dir)
    checked = validate_price_observations(src.food_prices, src.food_categories, src.price_regions)
    clean_cols = ["obs_id", "value", "category_code", "date_from", "date_to", "region_code", "recorded_at"]
    clean = checked.where(F.col("reason").isNull()).select(*clean_cols).distinct() \
        .withColumn("year", utc_year("date_from"))
    return _store(spark, clean, checked.where(F.col("reason").isNotNull()), "price_observations", table_dir)


def validate_payroll(payroll: DataFrame, codes: DataFrame, industries: DataFrame) -> DataFrame:
    """Every payroll row with ``reason``: NULL when valid, else the first failed rule."""
    checked = payroll
    for column, kind in (("value_type_code", "value_type"), ("calculation_code", "calculation"),
                         ("unit_code", "unit")):
        known = codes.where(F.col("kind") == kind).select(F.col("code").alias(column))
        checked = checked.join(_flag(known, column, f"_k_{column}"), column, "left")
    checked = checked.join(_flag(industries.withColumnRenamed("code", "industry_branch_code"),
                                 "industry_branch_code", "_ind"), "industry_branch_code", "left")
    rules = [
        ("value_missing_or_negative", F.col("value").isNotNull() & (F.col("value") >= 0)),
        ("unknown_value_type", F.col("_k_value_type_code").isNotNull()),
        ("unknown_calculation", F.col("_k_calculation_code").isNotNull()),
        ("unknown_unit", F.col("_k_unit_code").isNotNull()),
        ("missing_year", F.col("payroll_year").isNotNull()),
        ("quarter_out_of_range", F.col("payroll_quarter").between(1, 4)),
        ("unknown_industry", F.col("industry_branch_code").isNull() | F.col("_ind").isNotNull()),
    ]
    return checked.withColumn("reason", first_failed_rule(rules)).select(
        *[f.name for f in PAYROLL.fields], "reason")


def load_payroll_records(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Validate payroll reports and store the valid ones; corrections are all kept."""
    src = Sources(spark, data_dir)
    checked = validate_payroll(src.payroll, src.payroll_codes, src.industry_branches)
    clean = checked.where(F.col("reason").isNull()).drop("reason").distinct()
    return _store(spark, clean, checked.where(F.col("reason").isNotNull()), "payroll_records", table_dir)


def validate_economies(economies: DataFrame) -> DataFrame:
    """Distinct indicator rows with ``reason``; a country-year with differing valid rows is ambiguous."""
    rows = economies.distinct()
    rules = [
        ("missing_country", F.col("country").isNotNull()),
        ("missing_year", F.col("year").isNotNull()),
        ("negative_gdp", F.col("gdp").isNull() | (F.col("gdp") >= 0)),
        ("negative_population", F.col("population").isNull() | (F.col("population") >= 0)),
        ("gini_out_of_range", F.col("gini").isNull() | F.col("gini").between(0, 100)),
    ]
    checked = rows.withColumn("reason", first_failed_rule(rules))
    # one partition per country-year, holding its few distinct rows
    per_key = Window.partitionBy("country", "year")
    valid_rows = F.count(F.when(F.col("reason").isNull(), 1)).over(per_key)
    return checked.withColumn(
        "reason", F.when(F.col("reason").isNull() & (valid_rows > 1), F.lit("ambiguous")).otherwise(F.col("reason")))


def load_economies_indicators(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate the country indicators and store a clean table."""
    checked = validate_economies(Sources(spark, data_dir).economies)
    clean = checked.where(F.col("reason").isNull()).select(*[f.name for f in ECONOMIES.fields])
    return _store(spark, clean, checked.where(F.col("reason").isNotNull()), "economies_indicators", table_dir)
