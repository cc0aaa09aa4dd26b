"""The study's questions, answered from the panel.

1. Do wages fall in some industries? (:func:`wage_declines`)
2. How much of chosen foods does the mean wage buy in the first and last
   year? (:func:`purchasing_power`)
3. Which food rises in price slowest? (:func:`price_changes`,
   :func:`slowest_rising`)
4. Did food prices outgrow wages in some year? (:func:`yearly_summary`,
   :func:`prices_outpacing`, :func:`price_spikes`)
5. Do wages and prices follow GDP? (:func:`lagged_indicators`,
   :func:`indicator_changes`, plus correlations and regressions)

Conventions kept on purpose, because the answers are defined by them:
percent changes divide by the earlier value, except question 5's, which by
default divides by the current one; question 5 orders years by wage before
taking the preceding row; the yearly levels are unweighted means rounded
before growth is taken; foods pair by name across years, so codes sharing a
name pair crosswise. Every input here is the panel or smaller, so the global
window of question 5 (one row per year) is safe on a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import (growth_pct, growth_pct_of_current, in_ignoring_case, ratio,
                                              round0, round2, round_half_away_ratio)
from wagebasket.operators.series import next_year_pairs, pearson
from wagebasket.plans.economies import home_vs_peer_growth, peer_economies, peer_growth
from wagebasket.plans.panel import HOME_COUNTRY, build_panel, panel_years
from wagebasket.plans.prices import regional_series
from wagebasket.sources.tables import Sources, materialize

DEFAULT_FOODS = ("Chléb selský žitný", "Mléko plnotučné v sáčku")


# ---------------------------------------------------------------- yearly levels

def industry_wages(panel: DataFrame) -> DataFrame:
    """Each industry's wage once per year: year, industry_code, industry_name, avg_wage."""
    return panel.select("year", "industry_code", "industry_name", "avg_wage").distinct()


def food_prices_by_code(panel: DataFrame) -> DataFrame:
    """Each food code's price once per year: year, food_code, avg_price."""
    return panel.select("year", "food_code", "avg_price").distinct()


def mean_wage_by_year(panel: DataFrame) -> DataFrame:
    """M(y): unweighted mean over industries of the year's wages (unrounded)."""
    return industry_wages(panel).groupBy("year").agg(F.avg("avg_wage").alias("mean_wage"))


def mean_price_by_year(panel: DataFrame) -> DataFrame:
    """Unweighted mean over food codes of the year's prices (unrounded)."""
    return food_prices_by_code(panel).groupBy("year").agg(F.avg("avg_price").alias("mean_price"))


def yearly_summary(panel: DataFrame) -> DataFrame:
    """One row per panel year: rounded mean wage and price, and the year's GDP."""
    gdp = panel.groupBy("year").agg(F.max("gdp").alias("gdp"))
    return (mean_wage_by_year(panel).join(mean_price_by_year(panel), "year").join(gdp, "year")
            .select("year", round0("mean_wage").alias("avg_wage"), round2("mean_price").alias("avg_price"), "gdp"))


def _level_changes(summary: DataFrame) -> DataFrame:
    pairs = next_year_pairs(summary, [], ["avg_price", "avg_wage"])
    return pairs.select(
        "year_from",
        F.col("avg_price_from").alias("price_from"), F.col("avg_wage_from").alias("wage_from"),
        "year_to",
        F.col("avg_price_to").alias("price_to"), F.col("avg_wage_to").alias("wage_to"),
        growth_pct("avg_price_from", "avg_price_to").alias("_gp"),
        growth_pct("avg_wage_from", "avg_wage_to").alias("_gw"),
    )


def _rounded_changes(df: DataFrame) -> DataFrame:
    return df.select("year_from", "price_from", "wage_from", "year_to", "price_to", "wage_to",
                     round2("_gp").alias("price_change_pct"), round2("_gw").alias("wage_change_pct"))


def prices_outpacing(summary: DataFrame, min_gap_pp: float = 0.0) -> DataFrame:
    """Consecutive years whose price growth beat wage growth by more than ``min_gap_pp``."""
    changes = _level_changes(summary)
    return _rounded_changes(changes.where(F.col("_gp") > F.col("_gw") + F.lit(float(min_gap_pp))))


def price_spikes(summary: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Consecutive years whose price growth exceeded ``threshold_pct``, whatever wages did."""
    changes = _level_changes(summary)
    return _rounded_changes(changes.where(F.col("_gp") > F.lit(float(threshold_pct))))


def lagged_indicators(summary: DataFrame, order_by: str = "avg_wage") -> DataFrame:
    """Each year beside the preceding row's GDP, wage and price.

    Rows are ordered by ``order_by`` ('avg_wage' or 'year'), NULLs first and
    ties broken by year. With the default, the preceding row is the year with
    the next lower wage, not the year before.
    """
    if order_by not in ("avg_wage", "year"):
        raise ValueError("order_by must be 'avg_wage' or 'year'")
    w = Window.orderBy(F.col(order_by).asc_nulls_first(), F.col("year").asc())
    return summary.select(
        "year", "avg_wage", "avg_price", "gdp",
        F.lag("gdp").over(w).alias("prev_gdp"),
        F.lag("avg_wage").over(w).alias("prev_wage"),
        F.lag("avg_price").over(w).alias("prev_price"),
    )


def indicator_changes(lagged: DataFrame, base: str = "current") -> DataFrame:
    """Percent changes of GDP, wage and price against the preceding row.

    ``base='current'`` divides by the current value, ``'previous'`` by the
    preceding one. Rows without a preceding GDP drop. Sorted by the unrounded
    GDP change, largest first, NULL last, ties by year.
    """
    if base not in ("current", "previous"):
        raise ValueError("base must be 'current' or 'previous'")
    change = growth_pct_of_current if base == "current" else growth_pct
    rows = lagged.where(F.col("prev_gdp").isNotNull())
    return (rows.select(
        "year",
        round2(change("prev_gdp", "gdp")).alias("gdp_change_pct"),
        round2(change("prev_wage", "avg_wage")).alias("wage_change_pct"),
        round2(change("prev_price", "avg_price")).alias("price_change_pct"),
        change("prev_gdp", "gdp").alias("_g"),
    ).orderBy(F.col("_g").desc_nulls_last(), F.col("year").asc()).drop("_g"))


# ---------------------------------------------------------------- questions 1-3

def wage_declines(panel: DataFrame) -> DataFrame:
    """Consecutive years in which an industry's wage fell strictly."""
    pairs = next_year_pairs(industry_wages(panel), ["industry_code", "industry_name"], ["avg_wage"])
    falls = pairs.where(F.col("avg_wage_to") < F.col("avg_wage_from"))
    return falls.select(
        "year_from", "industry_code", "industry_name",
        F.col("avg_wage_from").alias("wage_from"), "year_to", F.col("avg_wage_to").alias("wage_to"),
        round2(growth_pct("avg_wage_from", "avg_wage_to")).alias("change_pct"),
    ).orderBy("industry_name", "year_from")


def _year_rows(df: DataFrame, panel: DataFrame, year: int | None, pick) -> DataFrame:
    if year is not None:
        return df.where(F.col("year") == year)
    # an equi-join with the one-row frame of the chosen year, not a cross join
    return df.join(panel.agg(pick("year").alias("year")), "year")


def purchasing_power(panel: DataFrame, foods: Sequence[str] = DEFAULT_FOODS, first_year: int | None = None,
                     last_year: int | None = None) -> DataFrame:
    """Units of chosen foods the mean wage buys in two years (first and last by default).

    Foods match by name ignoring case. Each distinct price of a name's codes
    in the first year pairs with each in the last year; the wage is the plain
    mean over industries; units are rounded up.
    """
    prices = panel.where(in_ignoring_case("food_name", list(foods))) \
        .select("food_name", "year", "avg_price").distinct().join(mean_wage_by_year(panel), "year")
    first = _year_rows(prices, panel, first_year, F.min).select(
        "food_name", F.col("avg_price").alias("price_first"), F.col("mean_wage").alias("m_first"))
    last = _year_rows(prices, panel, last_year, F.max).select(
        "food_name", F.col("avg_price").alias("price_last"), F.col("mean_wage").alias("m_last"))
    return first.join(last, "food_name").select(
        "food_name", "price_first", round0("m_first").alias("wage_first"),
        "price_last", round0("m_last").alias("wage_last"),
        F.ceil(ratio("m_first", "price_first")).cast("long").alias("units_first"),
        F.ceil(ratio("m_last", "price_last")).cast("long").alias("units_last"),
    )


def price_changes(panel: DataFrame) -> DataFrame:
    """Year-over-year percent change of each food's price, paired by name.

    Sorted by the unrounded change, ascending.
    """
    entries = panel.select("food_name", "year", "avg_price").distinct()
    pairs = next_year_pairs(entries, ["food_name"], ["avg_price"])
    change = growth_pct("avg_price_from", "avg_price_to")
    return (pairs.select(
        "food_name", "year_from", round2("avg_price_from").alias("price_from"),
        "year_to", round2("avg_price_to").alias("price_to"),
        round2(change).alias("change_pct"), change.alias("_c"),
    ).orderBy(F.col("_c").asc_nulls_first()).drop("_c"))


def slowest_rising(changes: DataFrame) -> DataFrame:
    """Foods by the arithmetic mean of their rounded yearly changes, slowest first.

    The mean is taken exactly on whole hundredths and rounded halves away
    from zero, so ties round the same on every engine.
    """
    hundredths = F.round(F.col("change_pct") * 100).cast("long")
    agg = changes.groupBy("food_name").agg(F.sum(hundredths).alias("_s"), F.count(hundredths).alias("_n"))
    return (agg.select(
        "food_name",
        (round_half_away_ratio("_s", "_n").cast("double") / 100).alias("avg_change_pct"),
        ratio("_s", "_n").alias("_mean"),
    ).orderBy(F.col("_mean").asc_nulls_first(), F.col("food_name")).drop("_mean"))


# ---------------------------------------------------------------- affordability views

def affordability_by_industry_rows(panel: DataFrame) -> DataFrame:
    """Packs of each food each industry's wage buys, per panel row."""
    units = F.when(F.col("avg_price") > 0, F.col("avg_wage") / F.col("avg_price"))
    return panel.select("year", "food_code", "industry_code", units.cast("double").alias("units"))


def affordability_all_foods(panel: DataFrame) -> DataFrame:
    """Units of every food the mean wage buys in every panel year."""
    rows = food_prices_by_code(panel).join(mean_wage_by_year(panel), "year")
    ok = (F.col("avg_price") > 0) & F.col("mean_wage").isNotNull()
    exact = F.when(ok, F.col("mean_wage") / F.col("avg_price"))
    return rows.select("year", "food_code", "avg_price", "mean_wage",
                       F.ceil(exact).cast("long").alias("units"), exact.cast("double").alias("units_exact"))


def affordability_change(panel: DataFrame) -> DataFrame:
    """Change in units each industry's wage buys between the first and last panel year."""
    units = affordability_by_industry_rows(panel).where(F.col("units").isNotNull())
    first = units.join(panel.agg(F.min("year").alias("year")), "year") \
        .select("industry_code", "food_code", F.col("units").alias("units_first"))
    last = units.join(panel.agg(F.max("year").alias("year")), "year") \
        .select("industry_code", "food_code", F.col("units").alias("units_last"))
    return first.join(last, ["industry_code", "food_code"]).select(
        "industry_code", "food_code", "units_first", "units_last",
        growth_pct("units_first", "units_last").alias("change_pct"))


def price_wage_scissors(panel: DataFrame) -> DataFrame:
    """Per industry, consecutive years in which mean food price growth beat its wage growth."""
    price = mean_price_by_year(panel)
    wages = industry_wages(panel).where(F.col("avg_wage").isNotNull()).join(price, "year")
    pairs = next_year_pairs(wages, ["industry_code"], ["avg_wage", "mean_price"])
    gp = growth_pct("mean_price_from", "mean_price_to")
    gw = growth_pct("avg_wage_from", "avg_wage_to")
    return pairs.select("industry_code", "year_from", gp.alias("price_change_pct"), gw.alias("wage_change_pct"),
                        (gp - gw).alias("gap_pp")).where(F.col("price_change_pct") > F.col("wage_change_pct"))


def real_wages(panel: DataFrame) -> DataFrame:
    """Wage index deflated by the food price index, relative to the first panel year."""
    base_year = panel.agg(F.min("year").alias("year"))
    prices = food_prices_by_code(panel)
    base_prices = prices.join(base_year, "year").where(F.col("avg_price") > 0) \
        .select("food_code", F.col("avg_price").alias("base_price"))
    price_index = prices.where(F.col("avg_price").isNotNull()).join(base_prices, "food_code") \
        .groupBy("year").agg((F.avg(F.col("avg_price") / F.col("base_price")) * 100).alias("price_index"))
    # one row per panel year, so a window over all of them is small
    every_year = Window.partitionBy()
    wage_index = mean_wage_by_year(panel) \
        .withColumn("base_wage", F.min_by("mean_wage", "year").over(every_year)) \
        .where(F.col("mean_wage").isNotNull())
    out = wage_index.join(price_index, "year").select(
        "year",
        (ratio("mean_wage", "base_wage") * 100).alias("wage_index"),
        "price_index",
    )
    return out.select("year", "wage_index", "price_index",
                      (ratio("wage_index", "price_index") * 100).alias("real_wage_index"))


# ---------------------------------------------------------------- question 5 statistics

def _growth_by_year(summary: DataFrame) -> DataFrame:
    pairs = next_year_pairs(summary, [], ["gdp", "avg_wage", "avg_price"])
    return pairs.select(
        F.col("year_to").alias("year"),
        growth_pct("gdp_from", "gdp_to").alias("gdp_growth"),
        growth_pct("avg_wage_from", "avg_wage_to").alias("wage_growth"),
        growth_pct("avg_price_from", "avg_price_to").alias("price_growth"),
    )


def growth_pairs(summary: DataFrame) -> DataFrame:
    """GDP growth (x) beside the wage or price growth (y) of the same and the next year: series, lag, year, x, y."""
    g = _growth_by_year(summary)
    answers = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.lit(lag).alias("lag"), (F.col("year") - lag).alias("gdp_year"),
                                           F.col(f"{s}_growth").alias("y")) for s in ("wage", "price") for lag in (0, 1)]))
    return g.select(answers.alias("a")).select("a.series", "a.lag", F.col("a.gdp_year").alias("year"), "a.y") \
        .join(g.select("year", F.col("gdp_growth").alias("x")), "year").select("series", "lag", "year", "x", "y")


def next_year_effect(summary: DataFrame) -> DataFrame:
    """Correlation of GDP growth with wage and price growth in the same and next year."""
    g = _growth_by_year(summary)
    later = g.select((F.col("year") - 1).alias("year"), F.col("wage_growth").alias("wage_next"),
                     F.col("price_growth").alias("price_next"))
    both = g.join(later, "year", "left")
    parts = []
    for series, lag, col in (("wage", 0, "wage_growth"), ("wage", 1, "wage_next"),
                             ("price", 0, "price_growth"), ("price", 1, "price_next")):
        n, corr = pearson("gdp_growth", col)
        parts.append(both.agg(F.lit(series).alias("series"), F.lit(lag).alias("lag"),
                              n.alias("n_pairs"), corr.alias("correlation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def growth_elasticity(summary: DataFrame) -> DataFrame:
    """OLS of wage growth and price growth on GDP growth over the panel years."""
    g = _growth_by_year(summary)
    parts = []
    for target, col in (("wage", "wage_growth"), ("price", "price_growth")):
        pts = g.where(F.col("gdp_growth").isNotNull() & F.col(col).isNotNull())
        parts.append(pts.agg(
            F.lit(target).alias("target"), F.count("*").alias("n_years"),
            F.regr_slope(col, "gdp_growth").alias("slope"),
            F.regr_intercept(col, "gdp_growth").alias("intercept"),
            F.regr_r2(col, "gdp_growth").alias("r_squared"),
        ))
    return parts[0].unionByName(parts[1]).where(F.col("n_years") >= 3)


def level_correlations(summary: DataFrame) -> DataFrame:
    """Pearson correlations between yearly GDP, mean wage and mean price levels."""
    parts = []
    for left, right in (("gdp", "avg_wage"), ("gdp", "avg_price"), ("avg_wage", "avg_price")):
        n, corr = pearson(left, right)
        parts.append(summary.agg(F.lit(left).alias("left"), F.lit(right).alias("right"),
                                 n.alias("n_years"), corr.alias("correlation")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- queries

def _panel(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    # every answer reads the panel several times; store it once so the facts are aggregated once
    return materialize(build_panel(Sources(spark, data_dir), country), "panel")


def stored_summary(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Yearly GDP, mean wage and mean price, stored: one row per panel year."""
    return materialize(yearly_summary(_panel(spark, data_dir, country)), "yearly-summary")


def wage_declines_by_industry(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Consecutive panel years in which an industry's average wage fell."""
    return wage_declines(_panel(spark, data_dir, country))


def purchasing_power_first_last(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                                foods: Sequence[str] = DEFAULT_FOODS, first_year: int | None = None,
                                last_year: int | None = None) -> DataFrame:
    """Units of chosen foods the average wage buys in the first and last panel year."""
    return purchasing_power(_panel(spark, data_dir, country), foods, first_year, last_year)


def food_price_changes(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Year-over-year percent change of each food's price across consecutive panel years."""
    return price_changes(_panel(spark, data_dir, country))


def slowest_rising_foods(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Foods ranked by mean yearly percent price change, slowest-rising first."""
    return slowest_rising(price_changes(_panel(spark, data_dir, country)))


def yearly_indicator_summary(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """One row per panel year: rounded mean wage, rounded mean food price, GDP."""
    return yearly_summary(_panel(spark, data_dir, country))


def prices_outpacing_wages(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                           min_gap_pp: float = 0.0) -> DataFrame:
    """Consecutive panel years in which food prices grew faster than wages."""
    return prices_outpacing(yearly_summary(_panel(spark, data_dir, country)), min_gap_pp)


def food_price_spikes(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                      threshold_pct: float = 10.0) -> DataFrame:
    """Consecutive panel years in which the mean food price grew by more than a threshold."""
    return price_spikes(yearly_summary(_panel(spark, data_dir, country)), threshold_pct)


def gdp_wage_price_lagged(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                          order_by: str = "avg_wage") -> DataFrame:
    """Yearly levels beside the preceding row's values, rows ordered by wage by default."""
    return lagged_indicators(yearly_summary(_panel(spark, data_dir, country)), order_by)


def gdp_wage_price_changes(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                           order_by: str = "avg_wage", base: str = "current") -> DataFrame:
    """Percent changes of GDP, wage and price against the preceding row."""
    return indicator_changes(lagged_indicators(yearly_summary(_panel(spark, data_dir, country)), order_by), base)


def affordability_by_industry(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Units of each food each industry's average wage buys, per panel year."""
    return affordability_by_industry_rows(_panel(spark, data_dir, country))


def affordability_all_foods_years(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Units of every food the mean wage buys in every panel year."""
    return affordability_all_foods(_panel(spark, data_dir, country))


def industry_food_affordability_change(spark: SparkSession, data_dir: str,
                                       country: str = HOME_COUNTRY) -> DataFrame:
    """Change in units of each food an industry's wage buys, first to last panel year."""
    return affordability_change(_panel(spark, data_dir, country))


def industry_price_wage_scissors(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Per industry, consecutive panel years where food prices outgrew that industry's wage."""
    return price_wage_scissors(_panel(spark, data_dir, country))


def real_wage_index(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Wage index deflated by the food price index, relative to the first panel year."""
    return real_wages(_panel(spark, data_dir, country))


def gdp_next_year_effect(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Correlate GDP growth with wage and price growth in the same and following year."""
    return next_year_effect(yearly_summary(_panel(spark, data_dir, country)))


def gdp_wage_elasticity(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Regress yearly wage and price growth on GDP growth."""
    return growth_elasticity(yearly_summary(_panel(spark, data_dir, country)))


def gdp_wage_price_correlation(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Pearson correlations between yearly GDP, mean wage and mean price levels."""
    return level_correlations(yearly_summary(_panel(spark, data_dir, country)))


# ---------------------------------------------------------------- regional and real-wage views

def regional_affordability(panel: DataFrame, regional: DataFrame) -> DataFrame:
    """Units of each food the national mean wage buys at each region's price, per panel year."""
    m = mean_wage_by_year(panel)
    rows = regional.where(F.col("avg_price").isNotNull()).join(m, "year")
    return rows.select("year", "region_code", "food_code", F.col("avg_price").alias("regional_price"), "mean_wage",
                       F.when(F.col("avg_price") > 0, F.col("mean_wage") / F.col("avg_price")).alias("units"))


def regional_purchasing_power(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Units of each food the national mean wage buys at regional prices, per panel year.

    Shows how far the national answer hides regional price differences.
    """
    src = Sources(spark, data_dir)
    regional = regional_series(src.food_prices, src.food_categories, src.price_regions)
    return regional_affordability(_panel(spark, data_dir, country), regional)


def real_wage_growth(panel: DataFrame) -> DataFrame:
    """Per industry and consecutive panel years: wage growth deflated by food price growth.

    Price growth is the unweighted mean of the foods' price ratios between the
    two years, over foods priced (above zero) in both.
    """
    prices = food_prices_by_code(panel).where(F.col("avg_price") > 0)
    ratios = next_year_pairs(prices, ["food_code"], ["avg_price"]) \
        .groupBy("year_from").agg(F.count("*").alias("n_foods"),
                                  F.avg(F.col("avg_price_to") / F.col("avg_price_from")).alias("_price_ratio"))
    wages = next_year_pairs(industry_wages(panel).where(F.col("avg_wage") > 0), ["industry_code"], ["avg_wage"])
    rows = wages.join(ratios, "year_from")
    wage_ratio = F.col("avg_wage_to") / F.col("avg_wage_from")
    return rows.select(
        "industry_code", "year_from", "n_foods",
        ((wage_ratio - 1) * 100).alias("wage_growth_pct"),
        ((F.col("_price_ratio") - 1) * 100).alias("price_growth_pct"),
        ((wage_ratio / F.col("_price_ratio") - 1) * 100).alias("real_wage_growth_pct"))


def industry_real_wage_growth(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Each industry's yearly wage growth deflated by the food price index."""
    return real_wage_growth(_panel(spark, data_dir, country))


def wage_growth_beside_peers(panel: DataFrame, peer_comparison: DataFrame) -> DataFrame:
    """Home mean-wage growth per consecutive panel years beside home and peer GDP growth.

    ``peer_comparison`` has the rows of :func:`home_vs_peer_growth`. The wage
    side is the study's mean wage over industries, unrounded; the gap is wage
    growth minus the peers' median GDP growth, in percentage points.
    """
    wages = next_year_pairs(mean_wage_by_year(panel), [], ["mean_wage"]).select(
        F.col("year_to").alias("year"), growth_pct("mean_wage_from", "mean_wage_to").alias("wage_growth_pct"))
    rows = wages.join(peer_comparison, "year", "left")
    return rows.select(
        "year", "wage_growth_pct", F.col("home_growth_pct").alias("home_gdp_growth_pct"),
        F.col("peer_median_pct").alias("peer_median_gdp_growth_pct"),
        F.coalesce("n_peers", F.lit(0)).cast("long").alias("n_peers"),
        (F.col("wage_growth_pct") - F.col("peer_median_pct")).alias("wage_vs_peer_gdp_pp"))


def wage_growth_vs_peer_gdp(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY,
                            continent: str = "Europe") -> DataFrame:
    """Home wage growth per consecutive panel years against the peers' median GDP growth.

    Puts the question whether wages follow GDP beside the neighbours' economies:
    a wage rise in a year when the whole region grew says less than one
    against a stalled region.
    """
    src, panel = Sources(spark, data_dir), _panel(spark, data_dir, country)
    peers = peer_growth(peer_economies(src.economies, src.countries, panel_years(panel), continent))
    return wage_growth_beside_peers(panel, home_vs_peer_growth(peers, country))
