"""Declared schemas of the raw source tables.

Every source is read with one of these instead of an inferred schema, so a
file with a drifted type fails at read time instead of silently changing a
result. Timestamps are instants (UTC); money is decimal(18,2) so that sums are
exact and means do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import types as T

FOOD_PRICES = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("date_from", T.TimestampType()),
    T.StructField("date_to", T.TimestampType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PAYROLL = T.StructType([
    T.StructField("payroll_id", T.LongType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("value_type_code", T.IntegerType()),
    T.StructField("unit_code", T.IntegerType()),
    T.StructField("calculation_code", T.IntegerType()),
    T.StructField("industry_branch_code", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("payroll_quarter", T.IntegerType()),
    T.StructField("reporter_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

FOOD_CATEGORIES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("price_unit", T.StringType()),
])

PRICE_REGIONS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

INDUSTRY_BRANCHES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

PAYROLL_CODES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
])

ECONOMIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("gini", T.DoubleType()),
    T.StructField("fertility", T.DoubleType()),
    T.StructField("taxes", T.DoubleType()),
])

COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("capital_city", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("region_in_world", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("surface_area", T.DoubleType()),
])

FOOD_BASKET = T.StructType([
    T.StructField("category_code", T.IntegerType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "food_prices": FOOD_PRICES,
    "payroll": PAYROLL,
    "food_categories": FOOD_CATEGORIES,
    "price_regions": PRICE_REGIONS,
    "industry_branches": INDUSTRY_BRANCHES,
    "payroll_codes": PAYROLL_CODES,
    "economies": ECONOMIES,
    "countries": COUNTRIES,
    "food_basket": FOOD_BASKET,
}
