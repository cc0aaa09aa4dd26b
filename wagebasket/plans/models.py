"""Models over the price feed, trained with Spark ML.

* Price-path clusters: each food's yearly national price path, divided by the
  food's own mean price, is a point with one coordinate per year; k-means
  groups foods whose paths move alike. The matrix is foods x years, bounded by
  the lookups.
* Price anomaly model: a linear model of log price on food-by-year, region and
  week-of-year effects, fitted on all valid observations. An observation's
  score is its absolute residual divided by the typical absolute residual of
  its food (a robust scale from a quantile sketch), so a price keyed in the
  wrong unit scores far above ordinary noise. Training is a distributed
  normal-equation solve whose size depends on the number of effects, not on
  the number of observations; beyond 4096 effects Spark iterates instead.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import utc_date, utc_year
from wagebasket.plans.observations import known_foods, national_annual_prices
from wagebasket.sources.tables import Sources, materialize


def price_paths(p: DataFrame) -> DataFrame:
    """Per food: normalised price per year (price / the food's mean price), years as columns.

    A year without a price gets 1.0, the food's own mean level.
    """
    known = p.where(F.col("avg_price").isNotNull())
    # one partition per food, holding one row per year
    level = known.withColumn("_mean", F.avg("avg_price").over(Window.partitionBy("food_code")))
    norm = level.where(F.col("_mean") > 0).select(
        "food_code", F.col("year").cast("string").alias("year"), (F.col("avg_price") / F.col("_mean")).alias("x"))
    wide = norm.groupBy("food_code").pivot("year").agg(F.first("x"))
    year_cols = [c for c in wide.columns if c != "food_code"]
    return wide.fillna(1.0, subset=year_cols)


def food_price_path_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 11,
                             max_iterations: int = 50) -> DataFrame:
    """Cluster foods whose normalised yearly national price paths move alike (k-means).

    Without prices there are no clusters and no rows. Warns when the clusters have not settled within ``max_iterations``.
    """
    src = Sources(spark, data_dir)
    # stored, because the pivot, the fit and the scoring each read the series
    wide = price_paths(materialize(national_annual_prices(src.food_prices, src.food_categories), "annual_prices"))
    year_cols = [c for c in wide.columns if c != "food_code"]
    if wide.isEmpty():
        return spark.createDataFrame([], "food_code int, food_name string, cluster int, distance_to_center double, n_years int")
    points = VectorAssembler(inputCols=year_cols, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, maxIter=max_iterations, featuresCol="features", predictionCol="cluster").fit(points)
    if model.summary.numIter >= max_iterations:
        warnings.warn(f"price path clusters have not settled after {max_iterations} iterations", stacklevel=2)
    centers = model.clusterCenters()
    scored = model.transform(points)
    names = src.food_categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"))
    # k centers learned from the data, one small row each
    center_rows = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)],
                                        "cluster int, center array<double>")
    with_center = scored.withColumn("cluster", F.col("cluster").cast("int")).join(center_rows, "cluster")
    sq = F.aggregate(F.zip_with(F.array(*[F.col(c) for c in year_cols]), F.col("center"),
                                lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    return with_center.join(names, "food_code").select(
        "food_code", "food_name", "cluster", F.sqrt(sq).alias("distance_to_center"),
        F.lit(len(year_cols)).alias("n_years"))


def observation_features(prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct valid observations with model features: food-year, region, week of year, log value.

    The region is the normalised code when the regions lookup knows it,
    'NATIONAL' for national prices and 'UNKNOWN' otherwise.
    """
    rows = prices.where(F.col("value").isNotNull() & (F.col("value") > 0) & F.col("category_code").isNotNull()) \
        .select("obs_id", "category_code", F.upper(F.trim("region_code")).alias("region_code"), "date_from",
                "value").distinct() \
        .join(known_foods(categories).withColumnRenamed("food_code", "category_code"), "category_code", "left_semi") \
        .join(regions.select("region_code", F.lit(True).alias("_known_region")), "region_code", "left")
    region = F.when(F.col("region_code").isNull(), F.lit("NATIONAL")) \
        .when(F.col("_known_region").isNull(), F.lit("UNKNOWN")).otherwise(F.col("region_code"))
    return rows.select(
        "obs_id", "category_code", "value",
        region.alias("region"),
        utc_year("date_from").alias("year"),
        F.weekofyear(utc_date("date_from")).alias("week"),
        F.concat_ws("-", F.col("category_code").cast("string"), utc_year("date_from").cast("string"))
        .alias("food_year"),
        F.log(F.col("value").cast("double")).alias("log_value"),
    )


def anomaly_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["food_year", "region"], outputCols=["food_year_ix", "region_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["food_year_ix", "region_ix", "week"],
                      outputCols=["food_year_v", "region_v", "week_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["food_year_v", "region_v", "week_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_value", predictionCol="log_expected",
                         regParam=1e-3, elasticNetParam=0.0, solver="auto"),
    ])


def score_observations(model, features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Residual-based anomaly score per observation (|residual| over its food's median |residual|).

    The typical residuals, one row per food, are stored before the join: Spark then
    knows their size and broadcasts them instead of shuffling observations by food.
    """
    scored = model.transform(features).withColumn("abs_resid", F.abs(F.col("log_value") - F.col("log_expected")))
    scale = materialize(scored.groupBy("category_code").agg(
        F.percentile_approx("abs_resid", 0.5, accuracy).alias("typical_resid")), "typical_residuals")
    return scored.join(scale, "category_code").select(
        "obs_id", "category_code", "region", "year", "week", "value",
        F.exp("log_expected").alias("expected_value"),
        F.when(F.col("typical_resid") > 0, F.col("abs_resid") / F.col("typical_resid")).alias("anomaly_score"))


def price_anomaly_model(spark: SparkSession, data_dir: str, review_score: float = 10.0) -> DataFrame:
    """Fit the price model on the feed and return observations scoring above ``review_score``; none without observations."""
    src = Sources(spark, data_dir)
    features = materialize(observation_features(src.food_prices, src.food_categories, src.price_regions),
                           "price_features")
    if features.isEmpty():
        score = [F.lit(None).cast("double").alias(c) for c in ("expected_value", "anomaly_score")]
        return features.select("obs_id", "category_code", "region", "year", "week", "value", *score)
    model = anomaly_pipeline().fit(features)
    return score_observations(model, features).where(F.col("anomaly_score") > review_score)
