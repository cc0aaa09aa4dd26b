"""The panel through time: as-of snapshots, restatement diffs and incremental refresh.

Facts are only ever added (late observations, later payroll corrections), and
each carries its arrival time (``recorded_at`` / ``reported_at``). A snapshot
keeps the rows known by a moment. A refresh folds newly arrived rows into a
stored panel by recomputing only the years they touch: the affected years are
found from the new rows alone, and only the facts of those years are read
(a date range the Parquet scan can use to skip row groups) and aggregated again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.expressions import exact_mean, utc_year
from wagebasket.plans.observations import known_foods, wage_reports
from wagebasket.plans.panel import HOME_COUNTRY, PANEL_COLUMNS, build_panel, home_gdp, panel_from_series
from wagebasket.sources.tables import Sources, fresh_folder, table_root

PANEL_KEY = ["year", "food_code", "industry_code"]


def parse_instant(ts: str | dt.datetime) -> dt.datetime:
    """A moment from a datetime or ISO text: date only, any offset, or Z; without an offset it is UTC."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def panel_as_of(src: Sources, as_of: str | dt.datetime, country: str = HOME_COUNTRY) -> DataFrame:
    """The panel from facts that had arrived by ``as_of`` (inclusive); lookups in full."""
    moment = F.lit(parse_instant(as_of))
    return build_panel(src, country,
                       prices=src.food_prices.where(F.col("recorded_at") <= moment),
                       payroll=src.payroll.where(F.col("reported_at") <= moment))


def panel_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Panel rows added, removed or changed from ``a`` to ``b`` (NULL equals NULL)."""
    left = a.select(*PANEL_KEY, F.col("avg_price").alias("price_a"), F.col("avg_wage").alias("wage_a"),
                    F.col("gdp").alias("gdp_a"), F.lit(True).alias("_in_a"))
    right = b.select(*PANEL_KEY, F.col("avg_price").alias("price_b"), F.col("avg_wage").alias("wage_b"),
                     F.col("gdp").alias("gdp_b"), F.lit(True).alias("_in_b"))
    both = left.join(right, PANEL_KEY, "full")
    same = (F.col("price_a").eqNullSafe(F.col("price_b")) & F.col("wage_a").eqNullSafe(F.col("wage_b"))
            & F.col("gdp_a").eqNullSafe(F.col("gdp_b")))
    kind = F.when(F.col("_in_a").isNull(), "added").when(F.col("_in_b").isNull(), "removed") \
        .when(~same, "changed")
    return both.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).select(
        *PANEL_KEY, "change_kind", "price_a", "price_b", "wage_a", "wage_b")


def panel_as_of_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2016-01-01T00:00:00",
                         country: str = HOME_COUNTRY) -> DataFrame:
    """The panel as it stood at ``as_of`` (UTC), from rows known by then."""
    return panel_as_of(Sources(spark, data_dir), as_of, country)


def panels_at_two_moments(src: Sources, as_of_a: str | dt.datetime, as_of_b: str | dt.datetime,
                          country: str = HOME_COUNTRY) -> tuple[DataFrame, DataFrame]:
    """The panels at two moments from one read and one aggregation of each fact table.

    An observation (a distinct obs_id, food, year and value) is known from the
    earliest arrival of any of its rows, so keeping it at a moment is the same
    as filtering the rows by arrival and then removing copies. Each series is
    aggregated once with a mean per moment; a series row exists at a moment
    when one of its rows had arrived by then.
    """
    a, b = F.lit(parse_instant(as_of_a)), F.lit(parse_instant(as_of_b))
    obs = src.food_prices.where(F.col("region_code").isNull() & F.col("category_code").isNotNull()) \
        .groupBy("obs_id", F.col("category_code").alias("food_code"), utc_year("date_from").alias("year"), "value") \
        .agg(F.min("recorded_at").alias("known_from")) \
        .join(known_foods(src.food_categories), "food_code", "left_semi")
    wages = wage_reports(src.payroll, src.industry_branches) \
        .select("industry_code", F.col("payroll_year").alias("year"), "value", F.col("reported_at").alias("known_from"))

    def by_moment(rows: DataFrame, keys: list[str]) -> DataFrame:
        parts = []
        for tag, moment in (("a", a), ("b", b)):
            known = F.col("known_from") <= moment
            parts += [exact_mean(F.when(known, F.col("value"))).alias(f"mean_{tag}"),
                      F.count(F.when(known, F.lit(1))).alias(f"n_{tag}")]
        return rows.groupBy(*keys).agg(*parts)

    prices, wage_series = by_moment(obs, ["food_code", "year"]), by_moment(wages, ["industry_code", "year"])
    foods = src.food_categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"),
                                       F.col("price_value").alias("unit_size"), F.col("price_unit").alias("unit"))
    industries = src.industry_branches.select(F.col("code").alias("industry_code"), F.col("name").alias("industry_name"))
    gdp = home_gdp(src.economies, country)

    def panel_at(tag: str) -> DataFrame:
        p = prices.where(F.col(f"n_{tag}") > 0).select("food_code", "year", F.col(f"mean_{tag}").alias("avg_price")) \
            .join(foods, "food_code")
        w = wage_series.where(F.col(f"n_{tag}") > 0) \
            .select("industry_code", "year", F.col(f"mean_{tag}").alias("avg_wage")).join(industries, "industry_code")
        return panel_from_series(p, w, gdp)

    return panel_at("a"), panel_at("b")


def panel_restatement_diff(spark: SparkSession, data_dir: str, as_of_a: str = "2012-01-01T00:00:00",
                           as_of_b: str = "2020-01-01T00:00:00", country: str = HOME_COUNTRY) -> DataFrame:
    """Panel rows added, removed or changed between two as-of moments.

    Both panels come from one read of each fact table (:func:`panels_at_two_moments`).
    """
    return panel_diff(*panels_at_two_moments(Sources(spark, data_dir), as_of_a, as_of_b, country))


def affected_years(src: Sources, new_prices: DataFrame, new_payroll: DataFrame) -> DataFrame:
    """Years whose panel rows new facts can change: national known-food prices or wage reports."""
    price_years = new_prices.where(F.col("region_code").isNull() & F.col("category_code").isNotNull()) \
        .join(known_foods(src.food_categories).withColumnRenamed("food_code", "category_code"),
              "category_code", "left_semi").select(utc_year("date_from").alias("year"))
    wage_years = wage_reports(new_payroll, src.industry_branches).select(F.col("payroll_year").alias("year"))
    return price_years.unionByName(wage_years).distinct()


def refresh_panel(src: Sources, stored: DataFrame, new_prices: DataFrame, new_payroll: DataFrame,
                  prices: DataFrame, payroll: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """The stored panel with the years touched by new facts recomputed.

    ``prices`` and ``payroll`` are all facts known after the batch (old and
    new). Rows of untouched years are kept as stored; rows of touched years are
    replaced by the recomputed ones, which inserts, updates and deletes by
    (year, food_code, industry_code). Deterministic in its inputs, so running
    the same batch again gives the same panel.
    """
    # a handful of calendar years: small enough to bring to the driver as literals,
    # which lets the scans skip row groups by date_from and payroll_year
    years = sorted(r.year for r in affected_years(src, new_prices, new_payroll).collect())
    kept = stored.select(*PANEL_COLUMNS).where(~F.col("year").isin(years))
    if not years:
        return kept
    lo = dt.datetime(years[0], 1, 1, tzinfo=dt.timezone.utc) - dt.timedelta(days=1)
    hi = dt.datetime(years[-1] + 1, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    prices_in = prices.where((F.col("date_from") >= F.lit(lo)) & (F.col("date_from") < F.lit(hi))) \
        .where(utc_year("date_from").isin(years))
    payroll_in = payroll.where(F.col("payroll_year").isin(years))
    redone = build_panel(src, country, prices=prices_in, payroll=payroll_in)
    return kept.unionByName(redone)


# ---------------------------------------------------------------- stored state for incremental refresh

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _moment(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def micros_of(ts: str | dt.datetime) -> int:
    return (parse_instant(ts) - EPOCH) // dt.timedelta(microseconds=1)


def arrived(df: DataFrame, column: str, lo: int | None, hi: int) -> DataFrame:
    """Rows that arrived from ``lo`` (inclusive) to ``hi`` (exclusive), by literals that the scan can use.

    Rows without an arrival time count as known from the start.
    """
    early = F.col(column) < F.lit(_moment(hi))
    return df.where(early | F.col(column).isNull()) if lo is None else df.where(early & (F.col(column) >= F.lit(_moment(lo))))


def _after_latest_arrival(src: Sources, lo: int) -> int:
    """The first moment after every fact that is there now, at least ``lo``."""
    latest = [df.agg(F.max(F.unix_micros(column))).first()[0]
              for df, column in ((src.food_prices, "recorded_at"), (src.payroll, "reported_at"))]
    return max([lo, *(micros + 1 for micros in latest if micros is not None)])


def _panel_path(state_dir: str, until: int) -> str:
    return f"{state_dir}/panel/until={until}"


def _record(spark: SparkSession, state_dir: str, until: int) -> None:
    spark.range(1).select(F.lit(until).cast("long").alias("until_micros")) \
        .write.mode("append").parquet(f"{state_dir}/progress")


def processed_until(spark: SparkSession, state_dir: str) -> int:
    """Arrival time (epoch microseconds, exclusive) up to which the stored panel is current."""
    return spark.read.parquet(f"{state_dir}/progress").agg(F.max("until_micros")).first()[0]


def stored_panel(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(_panel_path(state_dir, processed_until(spark, state_dir)))


def initialize_panel_state(src: Sources, state_dir: str, until: str | dt.datetime,
                           country: str = HOME_COUNTRY) -> DataFrame:
    """Store the panel of facts that arrived before ``until`` and record that moment."""
    hi = micros_of(until)
    panel = build_panel(src, country, prices=arrived(src.food_prices, "recorded_at", None, hi),
                        payroll=arrived(src.payroll, "reported_at", None, hi))
    path = _panel_path(state_dir, hi)
    panel.write.mode("overwrite").parquet(path)
    _record(src.spark, state_dir, hi)
    return src.spark.read.parquet(path)


def refresh_panel_state(src: Sources, state_dir: str, until: str | dt.datetime | None = None,
                        country: str = HOME_COUNTRY) -> DataFrame:
    """Fold facts that arrived since the last refresh (up to ``until``, default all) into the panel.

    Without ``until`` the latest arrival read is recorded, so facts that come
    later are found by the next refresh.
    Writes the new panel under its own ``until`` folder, reading the previous
    one, then records the new moment. A stopped or repeated refresh rewrites
    the same folder with the same rows, so it is idempotent.
    """
    spark = src.spark
    lo = processed_until(spark, state_dir)
    hi = _after_latest_arrival(src, lo) if until is None else micros_of(until)
    if hi <= lo:
        return stored_panel(spark, state_dir)
    new_prices = arrived(src.food_prices, "recorded_at", lo, hi)
    new_payroll = arrived(src.payroll, "reported_at", lo, hi)
    known_prices = arrived(src.food_prices, "recorded_at", None, hi)
    known_payroll = arrived(src.payroll, "reported_at", None, hi)
    refreshed = refresh_panel(src, spark.read.parquet(_panel_path(state_dir, lo)), new_prices, new_payroll,
                              known_prices, known_payroll, country)
    path = _panel_path(state_dir, hi)
    refreshed.write.mode("overwrite").parquet(path)
    _record(spark, state_dir, hi)
    return spark.read.parquet(path)


def incremental_panel_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2016-01-01T00:00:00",
                              country: str = HOME_COUNTRY, table_dir: str | None = None) -> DataFrame:
    """Store the panel as of ``cutoff``, then fold every later row in by refreshing touched years.

    The result equals the panel built from the whole tables.
    """
    src = Sources(spark, data_dir)
    state = fresh_folder(table_root(spark, table_dir), "panel-state")
    initialize_panel_state(src, state, cutoff, country)
    return refresh_panel_state(src, state, None, country)
