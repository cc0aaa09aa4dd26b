"""Models: the anomaly model finds mis-keyed prices; clusters are a k-means fixed point."""

import numpy as np
import pytest

from oracle import run_duckdb
from wagebasket.plans import models
from wagebasket.sources.tables import Sources

FOOD_YEAR_MEDIANS = """
  WITH obs AS (
    SELECT DISTINCT obs_id, category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
    FROM food_prices WHERE value > 0 AND category_code IN (SELECT code FROM food_categories)
  ), m AS (SELECT category_code, year, median(CAST(value AS DOUBLE)) AS m FROM obs GROUP BY ALL)
  SELECT obs_id, CAST(value AS DOUBLE) / m AS ratio FROM obs JOIN m USING (category_code, year)
"""


def test_anomaly_model_flags_prices_keyed_a_hundredfold(spark, medium_dir):
    _, ratios = run_duckdb(FOOD_YEAR_MEDIANS, medium_dir)
    hundredfold = {obs for obs, r in ratios if r > 30}
    assert hundredfold, "the data should hold prices keyed in hundredths"
    flagged = {r.obs_id for r in models.price_anomaly_model(spark, medium_dir).collect()}
    assert hundredfold <= flagged
    assert len(flagged) < 0.01 * len(ratios)


def test_clusters_are_a_kmeans_fixed_point(spark, medium_dir):
    out = models.food_price_path_clusters(spark, medium_dir, k=4, seed=11).collect()
    again = models.food_price_path_clusters(spark, medium_dir, k=4, seed=11).collect()
    assert sorted((r.food_code, r.cluster) for r in out) == sorted((r.food_code, r.cluster) for r in again)
    _, rows = run_duckdb("""
      WITH nat AS (
        SELECT DISTINCT obs_id, category_code AS f, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS y, value
        FROM food_prices WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
      ), p AS (SELECT f, y, CAST(sum(value) AS DOUBLE) / count(value) AS p FROM nat GROUP BY f, y HAVING count(value) > 0)
      SELECT f, y, p / avg(p) OVER (PARTITION BY f) FROM p""", medium_dir)
    foods = sorted({f for f, _, _ in rows})
    years = sorted({y for _, y, _ in rows})
    x = np.ones((len(foods), len(years)))
    for f, y, v in rows:
        x[foods.index(f), years.index(y)] = v
    label = {r.food_code: r.cluster for r in out}
    assert set(label) == set(foods)
    labels = np.array([label[f] for f in foods])
    centers = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for i, f in enumerate(foods):
        nearest = min(centers, key=lambda c: np.linalg.norm(x[i] - centers[c]))
        assert np.linalg.norm(x[i] - centers[label[f]]) <= np.linalg.norm(x[i] - centers[nearest]) + 1e-9
    dist = {r.food_code: r.distance_to_center for r in out}
    for i, f in enumerate(foods):
        assert dist[f] == pytest.approx(np.linalg.norm(x[i] - centers[label[f]]), rel=1e-6)


def test_models_of_an_empty_feed_have_no_rows(spark, small_dir, scratch_dir):
    sources = Sources(spark, small_dir)
    for name in ("food_prices", "food_categories", "price_regions"):
        rows = getattr(sources, name)
        (rows.limit(0) if name == "food_prices" else rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (models.food_price_path_clusters, models.price_anomaly_model):
        assert query(spark, scratch_dir).columns == query(spark, small_dir).columns
        assert query(spark, scratch_dir).count() == 0
