"""Sketch-based and sampling queries against brute force over the same rows."""

import math

import pytest

from oracle import run_duckdb
from wagebasket.plans import prices, wages

DISTINCT_PRICES = """
  SELECT DISTINCT obs_id, category_code AS food_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, value
  FROM food_prices WHERE value IS NOT NULL AND category_code IN (SELECT code FROM food_categories)
"""


def _sorted_groups(sql, data_dir):
    cols, rows = run_duckdb(sql, data_dir)
    groups = {}
    for *key, v in rows:
        groups.setdefault(tuple(key), []).append(v)
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(values, got, p):
    n = len(values)
    target = math.ceil(p * n)
    tol = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= tol + 1e-9 for r in ranks)


def test_price_quartiles_within_rank_tolerance(spark, medium_dir):
    groups = _sorted_groups(f"SELECT food_code, year, value FROM ({DISTINCT_PRICES})", medium_dir)
    out = prices.approx_price_quartiles(spark, medium_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.food_code, r.year)]
        assert r.n_values == len(values)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, q, p), (r, p)


def test_wage_quantiles_within_rank_tolerance(spark, medium_dir):
    sql = """SELECT industry_branch_code, payroll_year, value FROM payroll
             WHERE value_type_code = 5958 AND calculation_code = 100 AND value IS NOT NULL
               AND industry_branch_code IN (SELECT code FROM industry_branches)"""
    groups = _sorted_groups(sql, medium_dir)
    out = wages.approx_wage_quantiles(spark, medium_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.industry_code, r.year)]
        assert r.n_reports == len(values) and r.p50 <= r.p90
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_distinct_observation_sketch(spark, medium_dir):
    _, exact = run_duckdb("""SELECT category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER),
                                    count(DISTINCT obs_id), count(*) FROM food_prices GROUP BY ALL""", medium_dir)
    exact = {(c, y): (d, n) for c, y, d, n in exact}
    out = prices.approx_distinct_observations(spark, medium_dir).collect()
    assert len(out) == len(exact)
    assert any(d > 100 for d, _ in exact.values())
    for r in out:
        d, n = exact[(r.category_code, r.year)]
        assert r.n_rows == n
        if d <= 100:
            assert r.approx_obs == d
        else:
            assert abs(r.approx_obs - d) <= 0.05 * d


def test_distinct_observation_sketch_of_a_hot_group(spark):
    """One group far larger than the rest: the estimate stays within 5%."""
    rows = spark.range(0, 200_000).selectExpr("id % 150000 AS obs_id")
    from pyspark.sql import functions as F
    est = rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg("obs_id", prices.SKETCH_LG_K))).first()[0]
    assert abs(est - 150_000) <= 0.05 * 150_000


STRATA = """
  SELECT category_code, CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year, count(DISTINCT obs_id) AS size
  FROM food_prices
  WHERE region_code IS NULL AND category_code IN (SELECT code FROM food_categories)
  GROUP BY ALL
"""


@pytest.mark.parametrize("seed", [3, 17])
def test_stratified_sample(spark, medium_dir, seed):
    n = 5
    rows = prices.stratified_price_sample(spark, medium_dir, n=n, seed=seed).collect()
    _, strata = run_duckdb(STRATA, medium_dir)
    got = {}
    for r in rows:
        got[(r.category_code, r.year)] = got.get((r.category_code, r.year), 0) + 1
    assert got == {(c, y): min(n, size) for c, y, size in strata}
    assert len({r.obs_id for r in rows}) == len(rows)
    again = {r.obs_id for r in prices.stratified_price_sample(spark, medium_dir, n=n, seed=seed).collect()}
    assert again == {r.obs_id for r in rows}
    other = {r.obs_id for r in prices.stratified_price_sample(spark, medium_dir, n=n, seed=seed + 1).collect()}
    assert other != again


def test_sample_is_uniform_within_strata(spark):
    """Across 400 groups of 20 rows, each position is drawn about a quarter of the time."""
    from wagebasket.operators.distribution import sample_per_group
    df = spark.range(8000).selectExpr("id AS row_id", "id DIV 20 AS g", "id % 20 AS pos")
    picked = sample_per_group(df, ["g"], "row_id", 5, seed=7, salt_buckets=4)
    per_group = {r.g: r["count"] for r in picked.groupBy("g").count().collect()}
    assert set(per_group.values()) == {5} and len(per_group) == 400
    counts = {r.pos: r["count"] for r in picked.groupBy("pos").count().collect()}
    expected = 400 * 5 / 20
    assert all(abs(counts.get(p, 0) - expected) < 0.35 * expected for p in range(20)), counts
