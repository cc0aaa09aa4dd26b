"""The whole study in one run.

Reads the six sources with declared schemas, stores the panel and the
peer-economies table, registers the price-change and lagged-indicator views,
stores the five answers and reports how many rows each result holds. Every
table is replaced whole, so a run stopped part-way and started again, or run
twice, leaves the same tables; the answers are computed from the stored
panel, which also cuts the lineage back to the raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans import questions
from wagebasket.plans.economies import peer_economies, sort_peers
from wagebasket.plans.panel import HOME_COUNTRY, build_panel, panel_years
from wagebasket.sources.tables import Sources, replace_table, replace_view, table_root


def replace_answer(df: DataFrame, path: str) -> DataFrame:
    """Store a sorted answer with each row's position, and read it back in that order."""
    stored = replace_table(df.withColumn("position", F.monotonically_increasing_id()), path)
    return stored.orderBy("position").drop("position")


def run_study(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY, continent: str = "Europe",
              table_dir: str | None = None, foods: Sequence[str] = questions.DEFAULT_FOODS,
              first_year: int | None = None, last_year: int | None = None, min_gap_pp: float = 0.0,
              order_by: str = "avg_wage", base: str = "current") -> dict[str, DataFrame]:
    """Run the study; returns every result by name (tables read back from storage, in their order).

    The options are those of the single questions: foods and years of the
    purchasing power, the least gap of prices outpacing wages, and the order and
    base of the GDP comparison.
    """
    src = Sources(spark, data_dir)
    root = f"{table_root(spark, table_dir)}/study"
    panel = replace_table(build_panel(src, country), f"{root}/affordability_panel")
    peers = replace_table(peer_economies(src.economies, src.countries, panel_years(panel), continent),
                          f"{root}/peer_economies")
    changes = replace_view(questions.price_changes(panel), "food_price_changes")
    summary = questions.yearly_summary(panel)
    lagged = replace_view(questions.lagged_indicators(summary, order_by), "gdp_wage_price_lagged")
    answers = {
        "wage_declines_by_industry": questions.wage_declines(panel),
        "purchasing_power_first_last": questions.purchasing_power(panel, foods, first_year, last_year),
        "slowest_rising_foods": questions.slowest_rising(changes),
        "prices_outpacing_wages": questions.prices_outpacing(summary, min_gap_pp),
        "gdp_wage_price_changes": questions.indicator_changes(lagged, base),
    }
    stored = {name: replace_answer(df, f"{root}/{name}") for name, df in answers.items()}
    return {
        "build_affordability_panel": panel,
        "build_peer_economies_table": sort_peers(peers),
        "food_price_changes": changes,
        "gdp_wage_price_lagged": lagged,
        **stored,
    }


def affordability_report_run(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                             continent: str = "Europe", table_dir: str | None = None, **options) -> DataFrame:
    """Run the whole study and return one row per result with its row count; options as in :func:`run_study`."""
    results = run_study(spark, data_dir, country, continent, table_dir, **options)
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("result"), "row_count")
              for name, df in results.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
