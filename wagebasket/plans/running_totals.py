"""The panel kept current from stored sums, counts and sketches: a refresh reads new facts only.

Each refresh adds its facts' sums, counts and quantile sketches per food or industry
and year to a change-file table, together with a bitmap of the observations it has
counted. Re-delivered copies are recognised by these bitmaps, so no old fact is read
again, however late a row arrives. Everything of one refresh is committed at once: a
refresh that stopped half-way leaves nothing behind and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.bitmaps import bits_of, holds, stretch_of
from wagebasket.functions.expressions import ratio, utc_year
from wagebasket.plans.observations import PER_HEAD, WAGE_VALUE_TYPE
from wagebasket.plans.panel import HOME_COUNTRY, home_gdp, panel_from_series
from wagebasket.plans.revisions import arrived, micros_of
from wagebasket.sources.change_files import append_changes, live_folders, replace_base
from wagebasket.sources.tables import Sources, fresh_folder, materialize, table_root

TOTALS = ("kind string, code string, year int, stretch long, total decimal(38,2), n_values long, n_rows long, sketch binary, "
          "seen binary")
KEY = ["kind", "code", "year", "stretch"]
COMPACT_AFTER = 16
CUTOFFS = ("2008-01-01T00:00:00", "2016-01-01T00:00:00")
SKETCH_K = 400


def running_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals with the refreshes since the last compaction added up."""
    base, changes = live_folders(spark, path)
    folders = [*([base] if base else []), *changes.values()]
    stored = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    return stored.groupBy(*KEY).agg(
        F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows"),
        F.kll_merge_agg_double("sketch").alias("sketch"), F.bitmap_or_agg("seen").alias("seen")) \
        .withColumn("sketch", F.when(F.col("n_values") > 0, F.col("sketch"))).withColumn("seen", F.when(F.col("kind") == "seen", F.col("seen")))


def _sums(rows: DataFrame, kind: str) -> DataFrame:
    """Totals of rows with code, year and value."""
    sums = rows.groupBy("code", "year").agg(
        F.sum("value").cast("decimal(38,2)").alias("total"), F.count("value").alias("n_values"), F.count("*").alias("n_rows"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH_K).alias("sketch"))
    return sums.withColumn("kind", F.lit(kind)).withColumn("sketch", F.when(F.col("n_values") > 0, F.col("sketch")))


def fold_in(prices: DataFrame, payroll: DataFrame, path: str, number: int, compact_after: int = COMPACT_AFTER) -> None:
    """Add the facts of refresh ``number`` (from 0) to the totals under ``path``.

    A price observation counts once, however often it is delivered; its obs_id
    identifies it. Every payroll row counts. Rows without an obs_id can't be
    recognised later and count once per refresh.
    """
    spark = prices.sparkSession
    before = running_totals(spark, path)
    seen = materialize(before.where("kind = 'seen'").select("stretch", "seen"), "seen-observations")
    national = prices.where(F.col("region_code").isNull() & F.col("category_code").isNotNull()).select(
        "obs_id", F.col("category_code").cast("string").alias("code"), utc_year("date_from").alias("year"), "value").distinct()
    fresh = materialize(national.withColumn("stretch", stretch_of(F.col("obs_id"))).join(seen, "stretch", "left")
                        .where(~holds(F.col("seen"), F.col("obs_id")) | F.col("obs_id").isNull()).drop("seen"), "new-observations")
    wages = payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE) & (F.col("calculation_code") == PER_HEAD)
                          & F.col("industry_branch_code").isNotNull()) \
        .select(F.col("industry_branch_code").alias("code"), F.col("payroll_year").alias("year"), "value")
    ids = fresh.where("obs_id IS NOT NULL").groupBy("stretch").agg(bits_of(F.col("obs_id")).alias("seen")).withColumn("kind", F.lit("seen"))
    changes = spark.createDataFrame([], TOTALS)
    for part in (_sums(fresh, "price"), _sums(wages, "wage"), ids):
        changes = changes.unionByName(part, allowMissingColumns=True)
    if append_changes(changes, path, number) >= compact_after:
        replace_base(running_totals(spark, path), path, number)


def panel_from_totals(src: Sources, path: str, country: str = HOME_COUNTRY) -> DataFrame:
    """The affordability panel from the stored totals; no fact is read."""
    means = running_totals(src.spark, path).select("kind", "code", "year", ratio("total", "n_values").alias("mean"))
    foods = src.food_categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"),
                                       F.col("price_value").alias("unit_size"), F.col("price_unit").alias("unit"))
    industries = src.industry_branches.select(F.col("code").alias("industry_code"), F.col("name").alias("industry_name"))
    prices = means.where("kind = 'price'").select(F.col("code").cast("int").alias("food_code"), "year", F.col("mean").alias("avg_price"))
    wages = means.where("kind = 'wage'").select(F.col("code").alias("industry_code"), "year", F.col("mean").alias("avg_wage"))
    return panel_from_series(prices.join(foods, "food_code"), wages.join(industries, "industry_code"), home_gdp(src.economies, country))


def quartiles_from_totals(src: Sources, path: str) -> DataFrame:
    """Approximate quartiles of national prices per food and year, from merged sketches.

    The rank of each is within about 1 % of the values (a KLL sketch of size SKETCH_K).
    """
    known = src.food_categories.select(F.col("code").cast("string").alias("code"))
    rows = running_totals(src.spark, path).where("kind = 'price' AND n_values > 0").join(known, "code", "left_semi")
    return rows.select(F.col("code").cast("int").alias("food_code"), "year", "n_values",
                       *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"q{round(q * 100)}") for q in (0.25, 0.5, 0.75)])


def _filled(src: Sources, cutoffs: tuple[str, ...], table_dir: str | None) -> str:
    """Totals of all facts, folded in by the moments at which they arrived."""
    path = fresh_folder(table_root(src.spark, table_dir), "running-totals")
    moments = [micros_of(c) for c in cutoffs]
    for number, (lo, hi) in enumerate(zip([None, *moments], [*moments, micros_of("9999-01-01")])):
        fold_in(arrived(src.food_prices, "recorded_at", lo, hi), arrived(src.payroll, "reported_at", lo, hi), path, number)
    return path


def panel_from_running_totals(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = CUTOFFS,
                              country: str = HOME_COUNTRY, table_dir: str | None = None) -> DataFrame:
    """The panel from totals that were refreshed at every cutoff and at the end, each time from new facts only."""
    src = Sources(spark, data_dir)
    return panel_from_totals(src, _filled(src, cutoffs, table_dir), country)


def running_price_quartiles(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = CUTOFFS,
                            table_dir: str | None = None) -> DataFrame:
    """Approximate quartiles of national prices per food and year, from sketches merged over several refreshes."""
    src = Sources(spark, data_dir)
    return quartiles_from_totals(src, _filled(src, cutoffs, table_dir))
