"""Analyses of the food price feed beyond the panel.

Every query here scans the raw feed once per subset it needs (national,
regional or all rows). Copies of an observation are removed
by a distinct over the few columns a query needs (partial aggregation first, so
neighbouring copies vanish before the shuffle). Per-group order statistics use
value histograms or mergeable sketches, never a gathered group, because one
food can hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import (MICROS_PER_DAY, exact_mean, growth_pct, ratio, utc_year)
from wagebasket.operators.distribution import (exact_median, lower_median, median_of_histogram, sample_per_group,
                                               value_histogram)
from wagebasket.operators.series import first_and_last, linear_trend, next_year_pairs
from wagebasket.plans.observations import distinct_observations, known_foods, national_annual_prices
from wagebasket.sources.tables import Sources, materialize

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _national_p(src: Sources) -> DataFrame:
    return national_annual_prices(src.food_prices, src.food_categories)


# ---------------------------------------------------------------- finer series

def monthly_series(prices: DataFrame, categories: DataFrame) -> DataFrame:
    obs = distinct_observations(prices, categories, national_only=True, with_month=True)
    return obs.groupBy("food_code", "year", "month").agg(exact_mean("value").alias("avg_price"),
                                                        F.count("*").alias("n_obs"))


def monthly_national_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean national price of each food per calendar month (UTC)."""
    src = Sources(spark, data_dir)
    return monthly_series(src.food_prices, src.food_categories)


def seasonal_index(monthly: DataFrame) -> DataFrame:
    """Mean ratio of a month's price to its year's mean, in percent, from a monthly series."""
    yearly = monthly.groupBy("food_code", "year").agg(F.avg("avg_price").alias("year_mean"))
    ratios = monthly.join(yearly, ["food_code", "year"]) \
        .where(F.col("avg_price").isNotNull() & (F.col("year_mean") > 0)) \
        .select("food_code", "month", (F.col("avg_price") / F.col("year_mean")).alias("r"))
    return ratios.groupBy("food_code", "month").agg(F.count("*").alias("n_years"),
                                                   (F.avg("r") * 100).alias("seasonal_index"))


def seasonal_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index per food and month: mean ratio of a month's price to its year's mean."""
    src = Sources(spark, data_dir)
    return seasonal_index(monthly_series(src.food_prices, src.food_categories))


def regional_series(prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean price per food, normalised region and year over distinct regional rows."""
    codes = regions.select(F.col("region_code").alias("region"), F.col("name").alias("region_name"))
    rows = prices.where(F.col("region_code").isNotNull() & F.col("category_code").isNotNull()).select(
        "obs_id", F.col("category_code").alias("food_code"), utc_year("date_from").alias("year"),
        F.upper(F.trim("region_code")).alias("region"), "value").distinct()
    rows = rows.join(known_foods(categories), "food_code", "left_semi").join(codes, "region")
    return rows.groupBy("food_code", "region", "region_name", "year").agg(
        exact_mean("value").alias("avg_price"), F.count("*").alias("n_obs")
    ).withColumnRenamed("region", "region_code")


def regional_annual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of each food per region and year, region spellings normalised."""
    src = Sources(spark, data_dir)
    return regional_series(src.food_prices, src.food_categories, src.price_regions).select(
        "year", "food_code", "region_code", "region_name", "avg_price", "n_obs")


def regional_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each food's mean price within each region."""
    src = Sources(spark, data_dir)
    reg = regional_series(src.food_prices, src.food_categories, src.price_regions) \
        .where(F.col("avg_price").isNotNull())
    pairs = next_year_pairs(reg, ["food_code", "region_code"], ["avg_price"])
    return pairs.select("food_code", "region_code", "year_from", "year_to",
                        F.col("avg_price_from").alias("price_from"), F.col("avg_price_to").alias("price_to"),
                        growth_pct("avg_price_from", "avg_price_to").alias("change_pct"))


def regional_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the regional prices of each food in each year."""
    src = Sources(spark, data_dir)
    reg = regional_series(src.food_prices, src.food_categories, src.price_regions) \
        .where(F.col("avg_price").isNotNull())
    agg = reg.groupBy("year", "food_code").agg(
        F.count("*").alias("n_regions"), F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"), F.avg("avg_price").alias("mean_price"),
        F.stddev_pop("avg_price").alias("_sd"))
    return agg.select(
        "year", "food_code", "n_regions", "min_price", "max_price", "mean_price",
        F.when(F.col("min_price") > 0, (F.col("max_price") - F.col("min_price")) / F.col("min_price") * 100)
        .alias("spread_pct"),
        ratio("_sd", "mean_price").alias("cv"))


def regional_price_level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional price level per year relative to national prices (national = 100).

    Regional and national means come from one aggregation over one read of the
    feed (national rows are the ones without a region); a window over each
    food and year, a handful of rows, puts the national price beside each
    regional one.
    """
    src = Sources(spark, data_dir)
    rows = src.food_prices.where(F.col("category_code").isNotNull()).select(
        "obs_id", F.col("category_code").alias("food_code"), utc_year("date_from").alias("year"),
        F.upper(F.trim("region_code")).alias("region"), "value").distinct() \
        .join(known_foods(src.food_categories), "food_code", "left_semi")
    series = rows.groupBy("food_code", "region", "year").agg(exact_mean("value").alias("avg_price"))
    national = F.max(F.when(F.col("region").isNull(), F.col("avg_price"))).over(Window.partitionBy("food_code", "year"))
    both = series.withColumn("p", national) \
        .where(F.col("region").isNotNull() & F.col("avg_price").isNotNull() & (F.col("p") > 0))
    codes = src.price_regions.select(F.col("region_code").alias("region"), F.col("name").alias("region_name")).distinct()
    basket = both.join(codes, "region")
    return basket.groupBy(F.col("region").alias("region_code"), "region_name", "year").agg(
        F.count("*").alias("n_foods"), (F.avg(F.col("avg_price") / F.col("p")) * 100).alias("price_level_index"))


# ---------------------------------------------------------------- order statistics and sketches

def exact_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median national price of each food per year."""
    src = Sources(spark, data_dir)
    obs = distinct_observations(src.food_prices, src.food_categories, national_only=True)
    med = exact_median(obs, ["food_code", "year"], "value")
    return med.select("food_code", "year", F.col("n_values").cast("long").alias("n_values"),
                      F.col("median").alias("median_price"))


def approx_price_quartiles(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of all observed prices per food and year, from a quantile sketch.

    The sketch merges across partitions in bounded memory, so a hot food costs
    no more than any other; the rank error is at most ``n / accuracy``.
    """
    src = Sources(spark, data_dir)
    obs = distinct_observations(src.food_prices, src.food_categories, national_only=False) \
        .where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = obs.groupBy("food_code", "year").agg(F.count("*").alias("n_values"), q.alias("_q"))
    return agg.select("food_code", "year", "n_values", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_distinct_observations(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct observations per food code and year from an HLL sketch.

    One pass with no de-duplication shuffle: copies hash alike and the sketch
    ignores them. Small groups are counted exactly by the sketch's list mode.
    """
    src = Sources(spark, data_dir)
    rows = src.food_prices.select("category_code", utc_year("date_from").alias("year"), "obs_id")
    return rows.groupBy("category_code", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("obs_id", lg_k)).alias("approx_obs"),
        F.count("*").alias("n_rows"))


def price_outlier_flags(spark: SparkSession, data_dir: str, z_max: float = 10.0) -> DataFrame:
    """Observations far from their food and year's median, by robust z-score (median / MAD)."""
    src = Sources(spark, data_dir)
    obs = distinct_observations(src.food_prices, src.food_categories, national_only=False) \
        .where(F.col("value").isNotNull())
    keys = ["food_code", "year"]
    # both medians come from one histogram of values: the deviations of a value share its count.
    # It is stored once, so the feed is read twice in all: for the histogram and for the flagged rows.
    counts = materialize(obs.groupBy(*keys, "value").agg(F.count("*").alias("cnt")), "price_value_counts")
    m = median_of_histogram(value_histogram(counts, keys, "value", weight="cnt"), keys) \
        .select(*keys, F.col("median").alias("median_value"))
    devs = counts.join(m, keys).withColumn(
        "dev", F.abs(F.col("value").cast("double") - F.col("median_value")))
    mad = median_of_histogram(value_histogram(devs, keys, "dev", weight="cnt"), keys) \
        .select(*keys, F.col("median").alias("mad"))
    # the score depends only on the group and the value, so each distinct value is scored
    # once and only the values past z_max go back to the feed. They are stored, so that Spark knows
    # how few they are; copies are removed among the matching rows only
    flagged = materialize(devs.join(mad, keys).withColumn("robust_z", ratio("dev", "mad")) \
        .where(F.col("robust_z") > z_max).select(*keys, "value", "median_value", "mad", "robust_z"),
                          "price_outlier_values")
    rows = src.food_prices.where(F.col("category_code").isNotNull() & F.col("value").isNotNull()).select(
        "obs_id", F.col("category_code").alias("food_code"), utc_year("date_from").alias("year"), "value")
    return rows.join(flagged, [*keys, "value"]).select(
        "obs_id", F.col("food_code").alias("category_code"), "year", "value", "median_value", "mad", "robust_z").distinct()


def stratified_price_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 17) -> DataFrame:
    """A seeded uniform sample of ``n`` national observations per food and year."""
    src = Sources(spark, data_dir)
    cols = ["obs_id", "value", "category_code", "date_from", "date_to", "region_code", "recorded_at"]
    rows = src.food_prices.where(F.col("region_code").isNull() & F.col("category_code").isNotNull()) \
        .select(*cols).distinct() \
        .join(known_foods(src.food_categories).withColumnRenamed("food_code", "category_code"),
              "category_code", "left_semi") \
        .withColumn("year", utc_year("date_from"))
    return sample_per_group(rows, ["category_code", "year"], "obs_id", n, seed).select(*cols, "year")


# ---------------------------------------------------------------- feed quality

def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality counts of the raw feed per food code and year."""
    src = Sources(spark, data_dir)
    late_after = 36 * MICROS_PER_DAY
    per_obs = src.food_prices.groupBy(
        "obs_id", "category_code", "date_from", "value", "region_code", "recorded_at"
    ).agg(F.count("*").alias("copies"))
    regions = src.price_regions.select(F.col("region_code"), F.lit(True).alias("_known_region"))
    foods = src.food_categories.select(F.col("code").alias("category_code"), F.lit(True).alias("_known_food"))
    rows = per_obs.join(regions, "region_code", "left").join(foods, "category_code", "left").withColumn(
        "year", utc_year("date_from"))
    late = (F.unix_micros("recorded_at") - F.unix_micros("date_from")) > late_after
    return rows.groupBy("category_code", "year").agg(
        F.coalesce(F.max("_known_food"), F.lit(False)).alias("known_category"),
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
        F.count_if(F.col("value") <= 0).alias("n_nonpositive"),
        F.count_if(F.col("region_code").isNotNull() & F.col("_known_region").isNull()).alias("n_unknown_region"),
        F.count_if(late).alias("n_late"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after its collection week each observation arrived, per year."""
    src = Sources(spark, data_dir)
    rows = src.food_prices.select("obs_id", "date_from", "recorded_at").distinct()
    delay_micros = F.unix_micros("recorded_at") - F.unix_micros("date_from") - 7 * MICROS_PER_DAY
    delay = F.greatest(F.floor(delay_micros / F.lit(MICROS_PER_DAY)).cast("long"), F.lit(0).cast("long"))
    d = rows.select(utc_year("date_from").alias("year"), delay.alias("delay"))
    counts = d.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("delay") > 30).alias("n_late_30"),
        F.count_if(F.col("delay") > 365).alias("n_late_365"), F.max("delay").alias("max_delay_days"))
    med = lower_median(d, ["year"], "delay").select("year", F.col("median").cast("long").alias("median_delay_days"))
    return counts.join(med, "year")


# ---------------------------------------------------------------- trends of the national series

def food_price_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound yearly rate of each food's national price, first to last priced year."""
    src = Sources(spark, data_dir)
    fl = first_and_last(_national_p(src), ["food_code"], "avg_price")
    names = src.food_categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"))
    span = F.col("last_year") - F.col("first_year")
    ok = (span > 0) & (F.col("avg_price_first") > 0) & (F.col("avg_price_last") > 0)
    cagr = (F.pow(F.col("avg_price_last") / F.col("avg_price_first"), F.lit(1.0) / span) - 1) * 100
    return fl.join(names, "food_code").select(
        "food_code", "food_name", "first_year", "last_year", F.col("avg_price_first").alias("price_first"),
        F.col("avg_price_last").alias("price_last"), F.when(ok, cagr).alias("cagr_pct"))


def _yearly_changes(src: Sources) -> DataFrame:
    p = _national_p(src).where(F.col("avg_price").isNotNull())
    pairs = next_year_pairs(p, ["food_code"], ["avg_price"])
    return pairs.where(F.col("avg_price_from") != 0).withColumn(
        "change_pct", growth_pct("avg_price_from", "avg_price_to"))


def food_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and largest absolute yearly change of each food's price."""
    changes = _yearly_changes(Sources(spark, data_dir))
    return changes.groupBy("food_code").agg(
        F.count("*").alias("n_changes"), F.avg("change_pct").alias("mean_change_pct"),
        F.stddev_samp("change_pct").alias("stdev_change_pct"),
        F.max(F.abs("change_pct")).alias("max_abs_change_pct"))


def top_price_rises(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest year-over-year national price increases across all foods."""
    changes = _yearly_changes(Sources(spark, data_dir)).where(F.col("avg_price_from") > 0)
    order = [F.col("change_pct").desc(), F.col("food_code").asc(), F.col("year_from").asc()]
    # a top-k report: per-partition top k, then a merge of k rows per partition
    top = changes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "food_code",
                      "year_from", F.col("avg_price_from").alias("price_from"),
                      F.col("avg_price_to").alias("price_to"), "change_pct")


def rolling_three_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-year mean of each food's national price; missing years are skipped."""
    p = _national_p(Sources(spark, data_dir)).where(F.col("avg_price").isNotNull())
    # one partition per food holding one row per year
    trailing = Window.partitionBy("food_code").orderBy("year").rangeBetween(-2, 0)
    return p.select("food_code", "year", F.count("avg_price").over(trailing).cast("int").alias("n_years"),
                    F.avg("avg_price").over(trailing).alias("avg_price_3y"))


def basket_price_index(spark: SparkSession, data_dir: str, base_year: int | None = None) -> DataFrame:
    """Unweighted food price index per year against a base year, over foods priced in both."""
    p = _national_p(Sources(spark, data_dir)).where(F.col("avg_price").isNotNull())
    # the series has one row per food and year, so windows over it are small
    base = F.min("year").over(Window.partitionBy()) if base_year is None else F.lit(base_year)
    with_base = p.withColumn("_base_year", base).withColumn(
        "base_price", F.max(F.when(F.col("year") == F.col("_base_year"), F.col("avg_price")))
        .over(Window.partitionBy("food_code")))
    return with_base.where(F.col("base_price") > 0).groupBy("year").agg(
        F.count("*").alias("n_foods"), (F.avg(F.col("avg_price") / F.col("base_price")) * 100).alias("price_index"))


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yearly trend of each food's national price and next year's forecast."""
    fit = linear_trend(_national_p(Sources(spark, data_dir)), ["food_code"], "avg_price")
    return fit.select("food_code", "n_years", "slope", "intercept", "r_squared", "last_year", "forecast")


def food_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food codes whose names coincide after trimming and lower-casing."""
    cats = Sources(spark, data_dir).food_categories.select(
        F.lower(F.trim("name")).alias("normalised_name"), "code", "name")
    groups = cats.groupBy("normalised_name").agg(F.countDistinct("code").alias("group_size")) \
        .where(F.col("group_size") >= 2)
    same_name = cats.groupBy("normalised_name", "name").agg(F.countDistinct("code").alias("_same"))
    return cats.join(groups, "normalised_name").join(same_name, ["normalised_name", "name"]).select(
        "normalised_name", "code", "name", "group_size", (F.col("_same") > 1).alias("exact_duplicate"))
