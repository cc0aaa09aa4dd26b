"""Do the study's findings survive cleaner inputs?

The five answers are worked out four times: from the tables as they are, without
mistyped prices, with superseded payroll reports replaced, and with both. A
finding is what an answer says in words (a wage fell, a food became more
affordable), not its exact figures. The facts are aggregated once per variant of
each table; the four panels are put together from those small series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans import questions
from wagebasket.plans.panel import annual_food_price_table, annual_wage_table, home_gdp, panel_from_series
from wagebasket.plans.prices import price_outlier_flags
from wagebasket.plans.wages import current_versions
from wagebasket.sources.tables import Sources, materialize

ANSWERS = ["wage_declines_by_industry", "purchasing_power_first_last", "slowest_rising_foods",
           "prices_outpacing_wages", "gdp_wage_price_changes"]


def _sign(c: Column | str) -> Column:
    return F.signum(c).cast("int")


def findings(panel: DataFrame) -> DataFrame:
    """The distinct findings of the five answers: answer, finding (as JSON)."""
    summary = questions.yearly_summary(panel)
    slowest = questions.slowest_rising(questions.price_changes(panel))
    first = slowest.limit(1).select("food_name", F.lit(True).alias("first"))
    said = {
        "wage_declines_by_industry": questions.wage_declines(panel).select("industry_code", "year_from"),
        "purchasing_power_first_last": questions.purchasing_power(panel).select(
            "food_name", _sign(F.col("units_last") - F.col("units_first")).alias("change")),
        "slowest_rising_foods": slowest.join(first, "food_name", "left").select(
            "food_name", _sign("avg_change_pct").alias("change"), "first"),
        "prices_outpacing_wages": questions.prices_outpacing(summary).select("year_from"),
        "gdp_wage_price_changes": questions.indicator_changes(questions.lagged_indicators(summary)).select(
            "year", *[_sign(f"{name}_change_pct").alias(name) for name in ("gdp", "wage", "price")]),
    }
    out = None
    for answer in ANSWERS:
        rows = said[answer].select(F.lit(answer).alias("answer"), F.to_json(F.struct("*")).alias("finding"))
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def well_typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price observations without values of 0 or less and without flagged outliers.

    The outliers' ids are stored first, so Spark knows how few they are and sends
    them to the feed instead of shuffling it.
    """
    flagged = materialize(price_outlier_flags(spark, data_dir).select("obs_id"), "outlier-ids")
    return Sources(spark, data_dir).food_prices.where(F.col("value").isNull() | (F.col("value") > 0)) \
        .join(flagged, "obs_id", "left_anti")


def study_sensitivity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings kept, new and lost per answer when prices, payroll reports or both are cleaned."""
    src = Sources(spark, data_dir)
    typed_well = well_typed_prices(spark, data_dir)
    prices, clean_prices = (materialize(annual_food_price_table(rows, src.food_categories), "annual-prices")
                            for rows in (src.food_prices, typed_well))
    wages, clean_wages = (materialize(annual_wage_table(rows, src.industry_branches), "annual-wages")
                          for rows in (src.payroll, current_versions(src.payroll)))
    series = {"published": (prices, wages), "prices": (clean_prices, wages),
              "reports": (prices, clean_wages), "both": (clean_prices, clean_wages)}
    gdp = home_gdp(src.economies)
    found = None
    for scenario, (p, w) in series.items():
        panel = materialize(panel_from_series(p, w, gdp), "panel")
        rows = materialize(findings(panel), "findings").withColumn("scenario", F.lit(scenario))
        found = rows if found is None else found.unionByName(rows)

    where_found = found.groupBy("answer", "finding").agg(F.collect_set("scenario").alias("found_in"))
    # one row per answer that no scenario supports keeps answers without findings in the result
    none = spark.range(1).select(F.explode(F.array(*map(F.lit, ANSWERS))).alias("answer"),
                                 F.lit(None).cast("string").alias("finding"), F.array().cast("array<string>").alias("found_in"))
    before = F.array_contains("found_in", "published")
    now = F.array_contains("found_in", F.col("scenario"))
    return where_found.unionByName(none) \
        .withColumn("scenario", F.explode(F.array(*map(F.lit, series)))) \
        .groupBy("scenario", "answer").agg(F.count_if(before & now).alias("n_kept"), F.count_if(~before & now).alias("n_new"),
                                           F.count_if(before & ~now).alias("n_lost"))
