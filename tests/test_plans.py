"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scan."""

import pytest

from wagebasket.plans import models, panel, prices, questions, wages
from wagebasket.sources.buckets import store_bucketed
from wagebasket.sources.tables import Sources

QUERIES = [panel.annual_food_prices, panel.annual_industry_wages, questions.wage_declines_by_industry,
           questions.purchasing_power_first_last, questions.gdp_wage_price_changes, questions.real_wage_index,
            prices.price_outlier_flags,
           prices.exact_price_medians, prices.stratified_price_sample, prices.top_price_rises,
           wages.wage_decline_streaks, wages.payroll_quality_report]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian_product(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def formatted_scan(df, table: str) -> str:
    """The formatted explain section of the Parquet scan of ``table``."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = text.split("\n\n")
    return next(s for s in sections if "Scan parquet" in s and f"{table}.parquet" in s)


def test_price_scan_is_pruned_and_filtered(spark, small_dir):
    scan = formatted_scan(panel.annual_food_prices(spark, small_dir), "food_prices")
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "IsNull(region_code)" in pushed and "IsNotNull(category_code)" in pushed
    assert "note" not in schema and "recorded_at" not in schema and "date_to" not in schema


def test_wage_scan_pushes_code_filters(spark, small_dir):
    scan = formatted_scan(panel.annual_industry_wages(spark, small_dir), "payroll")
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(value_type_code,5958)" in pushed and "EqualTo(calculation_code,100)" in pushed


def test_hot_food_spreads_over_the_dedupe_shuffle(spark, small_dir):
    """The shuffle that removes copies hashes on the observation id, not only the food,
    so one food holding a large share of rows is spread over every task."""
    df = panel.annual_food_prices(spark, small_dir)
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    exchanges = [s for s in text.split("\n\n") if s.lstrip("(0123456789) ").startswith("Exchange")]
    keys = [next(line for line in s.splitlines() if line.startswith("Arguments")) for s in exchanges]
    assert any("hashpartitioning(obs_id" in k for k in keys), keys


def final_plan(df) -> str:
    """The adaptive plan as it ran, without the initial plan printed after it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", [prices.food_price_volatility, prices.top_price_rises,
                                   prices.regional_price_changes, wages.wage_decline_streaks],
                         ids=lambda q: q.__name__)
def test_consecutive_year_pairs_read_the_facts_once(spark, small_dir, query):
    """Both sides of the year-to-next-year self-join share one shuffled series."""
    plan = final_plan(query(spark, small_dir))
    assert plan.count("food_prices.parquet") + plan.count("payroll.parquet") == 1, plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("query", [wages.fte_vs_headcount_wage_ratio, wages.economy_wide_vs_industry_wage,
                                   wages.headcount_weighted_wage,
                                   wages.payroll_quality_report, prices.regional_price_level_index,
                                   panel.missing_series_years],
                         ids=lambda q: q.__name__)
def test_each_fact_table_is_read_once(spark, small_dir, query):
    """Queries that need two views of a fact table take both from one read."""
    plan = final_plan(query(spark, small_dir))
    assert plan.count("food_prices.parquet") <= 1 and plan.count("payroll.parquet") <= 1, plan


def test_peer_comparison_takes_its_years_from_the_stored_panel(spark, small_dir):
    plan = final_plan(questions.wage_growth_vs_peer_gdp(spark, small_dir))
    assert "food_prices.parquet" not in plan and "payroll.parquet" not in plan


@pytest.mark.parametrize("query", [models.price_anomaly_model, prices.price_outlier_flags], ids=lambda q: q.__name__)
def test_observations_meet_small_results_without_a_shuffle_by_food(spark, small_dir, query):
    """One food may hold a large share of the feed. With broadcasts limited to 64 KB,
    no join deals observations out by their food."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "65536")
    try:
        plan = final_plan(query(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning(category_code" not in plan and "hashpartitioning(food_code" not in plan


def test_bucketed_facts_are_not_shuffled(spark, small_dir, scratch_dir):
    """Neither a window over the bucket key nor a join on it moves the facts."""
    versions = wages.payroll_versions_by_reporter(spark, small_dir, table_dir=scratch_dir)
    assert "Exchange" not in versions._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, versions.collect())) == sorted(map(str, wages.payroll_corrections_upsert(spark, small_dir).collect()))
    prices = store_bucketed(Sources(spark, small_dir).food_prices, "prices", ["obs_id"], root=scratch_dir)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = prices.join(prices.where("value > 1000").select("obs_id"), "obs_id", "left_anti")
        assert "Exchange" not in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
