"""As-of wages, trend breaks, intervals, parities and forecasts against brute-force versions, on made-up rows."""

import datetime as dt
import decimal
import itertools
import math
import random

import numpy as np
import pytest

from wagebasket.plans import confidence, forecast, nowcast, parities, trend_breaks, wages
from wagebasket.sources.schemas import PAYROLL

UTC = dt.timezone.utc


def frame(spark, schema, rows):
    """Rows given as dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def slow_known_wage(reports, end):
    """Mean over industries of their mean in the latest four quarters, from the versions filed before ``end``."""
    current = {}
    for r in sorted((r for r in reports if r["reported_at"] and r["reported_at"] < end), key=lambda r: (r["reported_at"], r["payroll_id"])):
        current[r["reporter_id"], r["payroll_year"], r["payroll_quarter"], r["industry_branch_code"]] = r
    kept = [(r["payroll_year"] * 4 + r["payroll_quarter"] - 1, r["industry_branch_code"], float(r["value"]))
            for r in current.values() if r["value"] is not None and r["payroll_quarter"] in (1, 2, 3, 4) and r["industry_branch_code"] in "AB"]
    if not kept:
        return None, None
    latest = max(q for q, _, _ in kept)
    by_industry = {}
    for q, industry, value in kept:
        if q > latest - 4:
            by_industry.setdefault(industry, []).append(value)
    return np.mean([np.mean(v) for v in by_industry.values()]), latest


def test_each_week_meets_the_wages_known_by_its_end(spark):
    """Corrections, values that a correction takes back, reports at the very end of a week, gaps between weeks."""
    draw = random.Random(3)
    start = dt.datetime(2020, 1, 6, tzinfo=UTC)
    weeks = [start + dt.timedelta(days=7 * i) for i in (0, 1, 2, 5, 6, 9, 30, 31, 60)]
    reports = [dict(payroll_id=i, value=draw.choice([None, 100, 250, 400]), value_type_code=5958, calculation_code=100,
                    industry_branch_code=draw.choice("AABZ"), payroll_year=draw.choice([2019, 2020]), payroll_quarter=draw.choice([1, 2, 3, 4, 7, None]),
                    reporter_id=draw.randrange(3), reported_at=draw.choice([None, *[start + dt.timedelta(days=d, hours=h) for d in range(0, 420, 7) for h in (0, 0, 5)]]))
               for i in range(500)]
    payroll = frame(spark, PAYROLL, [{**r, "value": r["value"] and decimal.Decimal(r["value"])} for r in reports])
    industries = spark.createDataFrame([("A", "a"), ("B", "b")], "code string, name string")
    weekly = spark.createDataFrame([(w, 1, 7.0) for w in weeks], "week_start timestamp, food_code int, price double")
    ends = nowcast.week_ends(weekly)
    known = nowcast.known_wages(nowcast.wage_changes(payroll, industries, ends), len(weeks) - 1).collect()
    got = {r.week: (r.known_wage, r.latest) for r in known}
    for i, week in enumerate(weeks):
        wage, latest = slow_known_wage(reports, week + dt.timedelta(days=7))
        assert got.get(i, (None, None)) == (pytest.approx(wage) if wage else None, latest), week


def slow_cut(x, v, shortest, penalty):
    price = penalty * math.log(len(v)) * np.mean(np.diff(v) ** 2) / 2
    def cost(a, b):
        return np.sum((v[a:b] - np.polyval(np.polyfit(x[a:b], v[a:b], 1), x[a:b])) ** 2) + price
    cuts = (c for n in range(len(v) // shortest) for c in itertools.combinations(range(shortest, len(v) - shortest + 1), n))
    ways = [(0, *c, len(v)) for c in cuts if all(b - a >= shortest for a, b in zip((0, *c), (*c, len(v))))]
    return min(ways, key=lambda w: sum(cost(a, b) for a, b in zip(w, w[1:])))


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(6)
    for n in (6, 9, 14, 14, 14):
        x = np.cumsum(rng.choice([0.25, 0.5], n))
        v = np.where(np.arange(n) < n // 2, 0.1 * x, 3 - 0.3 * x) + rng.normal(scale=0.05, size=n)
        found = trend_breaks.cut_into_runs(x, v, 3, 3.0)
        assert (0, *[end for _, end, _ in found]) == slow_cut(x, v, 3, 3.0)
    flat = trend_breaks.cut_into_runs(np.arange(50.0), np.full(50, 2.0), 8)
    straight = trend_breaks.cut_into_runs(np.arange(50.0), 0.1 * np.arange(50.0), 8)
    assert flat == [(0, 50, 0.0)] and [r[:2] for r in straight] == [(0, 50)] and trend_breaks.cut_into_runs(np.arange(7.0), np.ones(7), 8) == []


def test_planted_break_is_dated(spark):
    start, rows = dt.date(2000, 1, 1), []
    for q in range(40):
        when = dt.date(2000 + q // 4, q % 4 * 3 + 1, 1)
        rows.append(("wage", "A", when, 2000 + q / 4, math.exp(0.05 * q / 4 if q < 20 else 0.25 - 0.1 * (q - 20) / 4) * (1 + 0.001 * (q % 2))))
    runs = trend_breaks.trend_runs(spark.createDataFrame(rows, "kind string, code string, period date, x double, value double")).orderBy("run").collect()
    assert [(r.first_period.year, r.n_points) for r in runs] == [(start.year, 20), (2005, 20)]
    assert [round(r.growth_pct) for r in runs] == [5, -10]


def test_intervals_match_all_possible_resamples(spark):
    """Five pairs in blocks of two: every resample can be listed."""
    x, y = np.array([1.0, 2.0, 4.0, 3.0, 7.0]), np.array([2.0, 1.0, 5.0, 4.0, 4.5])
    every = []
    for starts in itertools.product(range(4), repeat=3):
        rows = [s + k for s in starts for k in (0, 1)][:5]
        if len(set(x[rows])) > 1 and len(set(y[rows])) > 1:
            every.append(np.corrcoef(x[rows], y[rows])[0, 1])
    every = np.array(every)
    pairs = spark.createDataFrame([("wage", 0, 2000 + i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                  "series string, lag int, year int, x double, y double")
    one, again = (confidence.bootstrap_intervals(p, block_len=2).collect()[0] for p in (pairs, pairs.repartition(4)))
    assert one == again and abs(one.share_positive - (every > 0).mean()) < 0.01
    assert (every < one.low - 1e-9).mean() <= 0.03 and (every <= one.low + 1e-9).mean() >= 0.02
    assert (every > one.high + 1e-9).mean() <= 0.03 and (every >= one.high - 1e-9).mean() >= 0.02


def test_parities_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(4)
    rows = [(a, y, f, float(np.exp(rng.normal()))) for a in ("national", "N", "S") for y in (2000, 2001) for f in range(6) if rng.random() < 0.6]
    rows += [("far", 2000, 90, 3.0), ("far", 2000, 91, 4.0), ("N", 2001, 5, 0.0)]
    frame_ = spark.createDataFrame(rows, "area string, year int, food_code int, avg_price double")
    got = {(r.area, r.year): r for r in parities.price_parities(frame_, 2000).collect()}
    used = [r for r in rows if r[3] > 0 and r[0] != "far"]
    cells, foods = sorted({r[:2] for r in used}), sorted({r[2] for r in used})
    design = np.array([[r[:2] == c for c in cells] + [r[2] == f for f in foods] for r in used], float)
    effects = np.linalg.lstsq(design, np.log([r[3] for r in used]), rcond=None)[0]
    for c, effect in zip(cells, effects):
        assert got[c].price_index == pytest.approx(100 * math.exp(effect - effects[cells.index(("national", 2000))]))
        assert got[c].n_foods == sum(r[:2] == c for r in used)
    assert got["far", 2000].price_index is None
    later = {(r.area, r.year): r.price_index for r in parities.price_parities(frame_, 2001).collect()}
    assert later["N", 2000] / later["S", 2000] == pytest.approx(got["N", 2000].price_index / got["S", 2000].price_index)
    assert parities.price_parities(frame_.limit(0)).count() == 0


def test_the_rule_with_the_smallest_error_forecasts():
    assert forecast.best_forecast([2000, 2001, 2003], [5.0, 6.0, 9.0], 2004) == (9.0, "last", None)
    assert forecast.best_forecast([2000, 2001, 2002, 2003], [4.0, 4.0, 4.0, 4.0], 2005)[:2] == (4.0, "last")
    value, rule, error = forecast.best_forecast([2000, 2001, 2002, 2004], [1.0, 2.0, 4.0, 16.0], 2005)
    assert (rule, round(value, 6), round(error, 6)) == ("growth", 32.0, 0.0)
    value, rule, error = forecast.best_forecast([2000, 2001, 2002, 2003, 2005], [10.0, 12.0, 14.0, 16.0, 20.0], 2006)
    assert (rule, round(value, 6), round(error, 6)) == ("trend", 22.0, 0.0)


def test_pay_and_moves_add_up_to_the_growth_of_the_mean(spark):
    """Worked by hand for A and B: mean 150 before; pay of A rises, half of B's people come from A."""
    rows = [("A", 2000, 100.0, 50.0), ("B", 2000, 200.0, 50.0), ("A", 2001, 120.0, 25.0), ("B", 2001, 200.0, 75.0), ("C", 2001, 900.0, 10.0),
            ("D", 2000, 5.0, 0.0), ("D", 2001, 5.0, 4.0), ("A", 2003, 1.0, 1.0)]
    got = {r.industry_code: r for r in wages.growth_drivers(
        spark.createDataFrame(rows, "industry_code string, year int, wage double, employees double")).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].share_from_pct, got["A"].share_to_pct) == (50.0, 25.0)
    assert got["A"].pay_pp == pytest.approx(0.375 * 20 / 150 * 100) and got["B"].pay_pp == 0
    assert got["B"].move_pp == pytest.approx(0.25 * (200 - 165) / 150 * 100)
    assert sum(r.pay_pp + r.move_pp for r in got.values()) == pytest.approx((180 - 150) / 150 * 100)
