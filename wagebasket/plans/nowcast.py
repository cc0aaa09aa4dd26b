"""What the latest known wages buy, week by week.

Every weekly price meets the payroll reports that had been filed by the end of its
week, corrections included: an as-of join without a range join. A report version
counts from the first week after it was filed until the first week after its
successor was. So each version adds to the totals of its industry and quarter in
one week and takes itself out in another, and running sums give the state of every
week. Reports are aggregated to industries, quarters and weeks in one pass; all
that follows is bounded by these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import exact_mean, ratio
from wagebasket.plans.observations import known_foods, wage_reports
from wagebasket.plans.wages import REPORT_KEY
from wagebasket.sources.tables import Sources, materialize

DAY = "floor(unix_micros({}) / 86400000000)"


def weekly_national_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """week_start, food_code and price: the mean value of distinct national observations."""
    rows = prices.where(F.col("region_code").isNull() & F.col("category_code").isNotNull() & F.col("date_from").isNotNull()) \
        .select("obs_id", F.col("category_code").alias("food_code"), F.col("date_from").alias("week_start"), "value").distinct() \
        .join(known_foods(categories), "food_code", "left_semi")
    return rows.groupBy("week_start", "food_code").agg(exact_mean("value").alias("price")).where("price IS NOT NULL")


def week_ends(weekly: DataFrame) -> DataFrame:
    """week_start, its end (seven days later) and week, their number from 0 in order; one row per calendar week."""
    ends = weekly.select("week_start", (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).alias("week_end")).distinct()
    return ends.withColumn("week", F.row_number().over(Window.orderBy("week_end")) - 1)


def first_week_after(instants: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """Add week: the number of the first week that ends after ``column``; null if none does.

    Looked up by calendar day, so each row joins one row of a small table.
    """
    days = ends.groupBy(F.expr(DAY.format("week_end")).alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("week_end", "week"))).alias("ending"), F.min("week").alias("first"))
    known = instants.agg(F.min(F.expr(DAY.format(column))).alias("lo"), F.max(F.expr(DAY.format(column))).alias("hi"))
    every = known.where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("day"))
    later = F.first("first", ignorenulls=True).over(Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    lookup = materialize(every.join(days, "day", "full").withColumn("later", later).select("day", "ending", "later"), "week-lookup")
    same_day = F.get(F.filter("ending", lambda e: e["week_end"] > F.col(column)), F.lit(0))["week"]
    return instants.withColumn("day", F.expr(DAY.format(column))).join(lookup, "day", "left") \
        .withColumn("week", F.coalesce(same_day, "later")).drop("day", "ending", "later")


def wage_changes(payroll: DataFrame, industries: DataFrame, ends: DataFrame) -> DataFrame:
    """How the known reports change: total and n_reports by industry_code, quarter (year * 4 + quarter - 1) and week."""
    versions = Window.partitionBy(*["industry_code" if c == "industry_branch_code" else c for c in REPORT_KEY]) \
        .orderBy("reported_at", "payroll_id")
    reports = wage_reports(payroll, industries).where(F.col("reported_at").isNotNull() & F.col("payroll_quarter").between(1, 4)) \
        .withColumn("replaced_at", F.lead("reported_at").over(versions)).where("value IS NOT NULL")
    changes = reports.select(
        "industry_code", (F.col("payroll_year") * 4 + F.col("payroll_quarter") - 1).alias("quarter"), "value",
        F.explode(F.array(F.struct(F.col("reported_at").alias("at"), F.lit(1).alias("sign")),
                          F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))).alias("change")) \
        .select("industry_code", "quarter", "value", "change.at", "change.sign").where("at IS NOT NULL AND quarter IS NOT NULL")
    return first_week_after(changes, "at", ends).where("week IS NOT NULL").groupBy("industry_code", "quarter", "week").agg(
        F.sum(F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value"))).alias("total"), F.sum("sign").alias("n_reports"))


def _running(changes: DataFrame, keys: list[str], values: list[str], last_week: Column) -> DataFrame:
    """Running sums of ``values`` for every week from the first change on."""
    order = Window.partitionBy(*keys).orderBy("week")
    until = F.coalesce(F.lead("week").over(order) - 1, last_week)
    sums = changes.select(*keys, "week", until.alias("until"), *[F.sum(v).over(order).alias(v) for v in values])
    return sums.select(*keys, *values, F.explode(F.sequence("week", "until")).alias("week"))


def known_wages(changes: DataFrame, last_week: int) -> DataFrame:
    """week, known_wage and latest quarter: the mean over industries of each one's mean in the latest four quarters."""
    last = F.lit(last_week)
    present = _running(changes.groupBy("quarter", "week").agg(F.sum("n_reports").alias("n_reports")), ["quarter"], ["n_reports"], last)
    latest = present.where("n_reports > 0").groupBy("week").agg(F.max("quarter").alias("latest"))
    wanted = latest.select("week", "latest", F.explode(F.sequence(F.col("latest") - 3, "latest")).alias("quarter"))
    by_industry = _running(changes, ["industry_code", "quarter"], ["total", "n_reports"], last).join(wanted, ["week", "quarter"]) \
        .groupBy("week", "latest", "industry_code").agg(F.sum("total").alias("total"), F.sum("n_reports").alias("n_reports"))
    return by_industry.where("n_reports > 0").groupBy("week", "latest").agg(F.avg(ratio("total", "n_reports")).alias("known_wage"))


def weekly_affordability_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each food that the wages known at the end of each week buy at that week's national price.

    Later reports and corrections never change a week's wage; late prices change
    its price. The wage is null before any report was filed.
    """
    src = Sources(spark, data_dir)
    weekly = materialize(weekly_national_prices(src.food_prices, src.food_categories), "weekly-prices")
    ends = materialize(week_ends(weekly), "weeks")
    changes = materialize(wage_changes(src.payroll, src.industry_branches, ends), "wage-changes")
    wages = materialize(known_wages(changes, ends.count() - 1), "known-wages")
    units = F.when(F.col("price") > 0, F.col("known_wage") / F.col("price"))
    return weekly.join(ends, "week_start").join(wages, "week", "left").select(
        "week_start", "food_code", "price", "known_wage", F.floor(F.col("latest") / 4).cast("int").alias("wage_year"),
        (F.col("latest") % 4 + 1).cast("int").alias("wage_quarter"), F.ceil(units).alias("units"), units.alias("units_exact"))
