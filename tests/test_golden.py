"""A tiny hand-built data set with results worked out by hand.

All rows are made up for this test. Prices are national prices dated 1 June;
a cell with two values is two rows; '-' is no row.

| Series            | 2010         | 2011      | 2012  | 2013  | 2014  | 2015  |
| Price 1 Bread kg  | 19, 21       | 22        | 27    | 28    | 29    | 30    |
| Price 2 Milk l    | 15           | 15, NULL  | 18    | 19    | -     | 21    |
| Price 3 Sugar kg  | 25           | 24        | 24    | 21    | -     | 20    |
| Price 4 Wine l    | -            | -         | -     | 31    | -     | 33    |
| Wage A Farming    | 19000, 21000 | 21000     | 21000 | 23000 | 23500 | 22000 |
| Wage B Mining     | 30000        | 33000     | 31000 | 32000 | -     | 36000 |
| GDP Homeland      | 1000         | 1050      | 1029  | 1060  | -     | 1200  |
| GDP Northland     | 2000         | NULL      | -     | -     | 2100  | -     |

Farland (Asia) and 'Union area' (an aggregate) have 2010 rows; Northland is
listed twice in countries. Decoys, each 999 in 2010, must change nothing: a
regional Bread price, a price of unknown food 99, industry A rows of another
value type and another calculation, and a wage row without an industry.
"""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wagebasket.plans import panel, prices, questions, revisions, wages
from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.tables import Sources

UTC = dt.timezone.utc
D = Decimal


def _ts(y, m=6, d=1):
    return dt.datetime(y, m, d, tzinfo=UTC)


def _price_rows():
    series = {
        1: {2010: [19, 21], 2011: [22], 2012: [27], 2013: [28], 2014: [29], 2015: [30]},
        2: {2010: [15], 2011: [15, None], 2012: [18], 2013: [19], 2015: [21]},
        3: {2010: [25], 2011: [24], 2012: [24], 2013: [21], 2015: [20]},
        4: {2013: [31], 2015: [33]},
    }
    rows = []
    for food, years in series.items():
        for year, values in years.items():
            for v in values:
                rows.append((food, year, None, v))
    rows += [(1, 2010, "R1", 999), (99, 2010, None, 999)]
    return [dict(obs_id=i, value=None if v is None else D(v).quantize(D("0.01")), category_code=f,
                 date_from=_ts(y), date_to=_ts(y, 6, 7), region_code=r, recorded_at=_ts(y, 6, 10), note=None)
            for i, (f, y, r, v) in enumerate(rows, start=1)]


def _payroll_rows():
    wages = {"A": {2010: [19000, 21000], 2011: [21000], 2012: [21000], 2013: [23000], 2014: [23500], 2015: [22000]},
             "B": {2010: [30000], 2011: [33000], 2012: [31000], 2013: [32000], 2015: [36000]}}
    rows = [(ind, y, 5958, 100, v) for ind, years in wages.items() for y, vs in years.items() for v in vs]
    rows += [("A", 2010, 0, 100, 999), ("A", 2010, 5958, 0, 999), (None, 2010, 5958, 100, 999)]
    return [dict(payroll_id=i, value=D(v).quantize(D("0.01")), value_type_code=t, unit_code=501, calculation_code=c,
                 industry_branch_code=ind, payroll_year=y, payroll_quarter=1, reporter_id=i,
                 reported_at=_ts(y, 4, 1)) for i, (ind, y, t, c, v) in enumerate(rows, start=1)]


def _economies_rows():
    gdp = {"Homeland": {2010: 1000, 2011: 1050, 2012: 1029, 2013: 1060, 2015: 1200},
           "Northland": {2010: 2000, 2011: None, 2014: 2100}, "Farland": {2010: 500}, "Union area": {2010: 9000}}
    return [dict(country=c, year=y, gdp=None if g is None else float(g), population=1000, gini=None,
                 fertility=None, taxes=None) for c, years in gdp.items() for y, g in years.items()]


TABLES = {
    "food_prices": _price_rows(),
    "payroll": _payroll_rows(),
    "food_categories": [dict(code=1, name="Bread", price_value=1.0, price_unit="kg"),
                        dict(code=2, name="Milk", price_value=1.0, price_unit="l"),
                        dict(code=3, name="Sugar", price_value=1.0, price_unit="kg"),
                        dict(code=4, name="Wine", price_value=0.75, price_unit="l")],
    "price_regions": [dict(region_code="R1", name="Region one")],
    "industry_branches": [dict(code="A", name="Farming"), dict(code="B", name="Mining")],
    "payroll_codes": [dict(code=5958, kind="value_type", name="wage"), dict(code=100, kind="calculation", name="head"),
                      dict(code=501, kind="unit", name="currency")],
    "economies": _economies_rows(),
    "countries": [dict(country="Homeland", abbreviation="HOM", capital_city="H", continent="Europe",
                       region_in_world="W", population=1000, surface_area=1.0),
                  dict(country="Northland", abbreviation="NOR", capital_city="N", continent="Europe",
                       region_in_world="N", population=1000, surface_area=1.0),
                  dict(country="Northland", abbreviation="NOR", capital_city="N", continent="Europe",
                       region_in_world="N", population=1000, surface_area=1.0),
                  dict(country="Farland", abbreviation="FAR", capital_city="F", continent="Asia",
                       region_in_world="E", population=1000, surface_area=1.0)],
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, rows in TABLES.items():
        schema = spark.createDataFrame([], SOURCE_SCHEMAS[name]).toArrow().schema
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), root / f"{name}.parquet")
    return str(root)


HOME = "homeland"


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_annual_series_ignore_decoys(spark, golden):
    prices = {(r.food_code, r.year): r.avg_price for r in panel.annual_food_prices(spark, golden).collect()}
    assert len(prices) == 18 and prices[(1, 2010)] == 20.0 and prices[(2, 2011)] == 15.0
    wages = {(r.industry_code, r.year): r.avg_wage for r in panel.annual_industry_wages(spark, golden).collect()}
    assert len(wages) == 11 and wages[("A", 2010)] == 20000.0


def test_panel_needs_all_three_inputs(spark, golden):
    p = panel.build_panel(Sources(spark, golden), HOME)
    assert p.count() == 34
    assert sorted(r.year for r in p.select("year").distinct().collect()) == [2010, 2011, 2012, 2013, 2015]


def test_wage_declines(spark, golden):
    assert _tuples(questions.wage_declines_by_industry(spark, golden, country=HOME)) == [
        (2011, "B", "Mining", 33000.0, 2012, 31000.0, -6.06)]


def test_purchasing_power(spark, golden):
    got = sorted(_tuples(questions.purchasing_power_first_last(spark, golden, country=HOME, foods=["bread", "MILK"])))
    assert got == [("Bread", 20.0, 25000.0, 30.0, 29000.0, 1250, 967),
                   ("Milk", 15.0, 25000.0, 21.0, 29000.0, 1667, 1381)]


def test_price_changes_and_ranking(spark, golden):
    changes = {(r.food_name, r.year_to): r.change_pct
               for r in questions.food_price_changes(spark, golden, country=HOME).collect()}
    assert changes == {("Bread", 2011): 10.0, ("Bread", 2012): 22.73, ("Bread", 2013): 3.7,
                       ("Milk", 2011): 0.0, ("Milk", 2012): 20.0, ("Milk", 2013): 5.56,
                       ("Sugar", 2011): -4.0, ("Sugar", 2012): 0.0, ("Sugar", 2013): -12.5}
    assert _tuples(questions.slowest_rising_foods(spark, golden, country=HOME)) == [
        ("Sugar", -5.5), ("Milk", 8.52), ("Bread", 12.14)]


def test_yearly_summary(spark, golden):
    assert sorted(_tuples(questions.yearly_indicator_summary(spark, golden, country=HOME))) == [
        (2010, 25000.0, 20.0, 1000.0), (2011, 27000.0, 20.33, 1050.0), (2012, 26000.0, 23.0, 1029.0),
        (2013, 27500.0, 24.75, 1060.0), (2015, 29000.0, 26.0, 1200.0)]


def test_prices_outpacing_wages_and_spikes(spark, golden):
    def pairs(df):
        return sorted((r.year_from, r.price_change_pct, r.wage_change_pct) for r in df.collect())
    assert pairs(questions.prices_outpacing_wages(spark, golden, country=HOME)) == [
        (2011, 13.13, -3.7), (2012, 7.61, 5.77)]
    assert pairs(questions.prices_outpacing_wages(spark, golden, country=HOME, min_gap_pp=15)) == [(2011, 13.13, -3.7)]
    assert pairs(questions.food_price_spikes(spark, golden, country=HOME)) == [(2011, 13.13, -3.7)]
    assert pairs(questions.food_price_spikes(spark, golden, country=HOME, threshold_pct=15)) == []


def test_lag_follows_wage_order(spark, golden):
    lagged = questions.gdp_wage_price_lagged(spark, golden, country=HOME).collect()
    prev = {r.year: r.prev_wage for r in lagged}
    assert prev == {2010: None, 2012: 25000.0, 2011: 26000.0, 2013: 27000.0, 2015: 27500.0}


def test_indicator_changes_both_ways(spark, golden):
    assert _tuples(questions.gdp_wage_price_changes(spark, golden, country=HOME)) == [
        (2015, 11.67, 5.17, 4.81), (2012, 2.82, 3.85, 13.04), (2011, 2.0, 3.7, -13.13), (2013, 0.94, 1.82, 17.86)]
    assert _tuples(questions.gdp_wage_price_changes(spark, golden, country=HOME, order_by="year",
                                                    base="previous")) == [
        (2015, 13.21, 5.45, 5.05), (2011, 5.0, 8.0, 1.65), (2013, 3.01, 5.77, 7.61), (2012, -2.0, -3.7, 13.13)]


def _only(df, *columns, **where):
    """Values of ``columns`` in the single row that matches ``where``."""
    rows = [r for r in df.collect() if all(r[k] == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return tuple(rows[0][c] for c in columns)


def test_price_quality_and_arrival(spark, golden):
    report = prices.price_quality_report(spark, golden)
    counts = ["known_category", "n_rows", "n_distinct", "n_null_value", "n_nonpositive", "n_unknown_region", "n_late"]
    assert _only(report, *counts, category_code=1, year=2010) == (True, 3, 3, 0, 0, 0, 0)
    assert _only(report, *counts, category_code=2, year=2011) == (True, 2, 2, 1, 0, 0, 0)
    assert _only(report, "known_category", "n_rows", category_code=99, year=2010) == (False, 1)
    # every row arrives nine days after the start of its week, two days after its end
    assert _only(prices.late_arrival_profile(spark, golden), "n_rows", "n_late_30", "max_delay_days",
                 "median_delay_days", year=2010) == (6, 0, 2, 2)


def test_payroll_quality(spark, golden):
    assert _only(wages.payroll_quality_report(spark, golden), "n_rows", "n_null_value", "n_null_industry",
                 "n_unknown_industry", "n_null_quarter", "n_unknown_code", "n_superseded", year=2010) == (6, 0, 1, 0, 0, 2, 0)


def test_regional_prices(spark, golden):
    assert _tuples(prices.regional_annual_prices(spark, golden)) == [(2010, 1, "R1", "Region one", 999.0, 1)]
    level = prices.regional_price_level_index(spark, golden)
    assert _only(level, "n_foods", "price_level_index", region_code="R1", year=2010) == (1, pytest.approx(4995.0))


def test_finer_price_series(spark, golden):
    assert _only(prices.monthly_national_prices(spark, golden), "month", "avg_price", "n_obs",
                 food_code=1, year=2010) == (6, 20.0, 2)
    assert _only(prices.exact_price_medians(spark, golden), "n_values", "median_price", food_code=1, year=2010) == (2, 20.0)
    rolling = prices.rolling_three_year_prices(spark, golden)
    assert _only(rolling, "n_years", "avg_price_3y", food_code=3, year=2012) == (3, pytest.approx(73 / 3))
    assert _only(rolling, "n_years", "avg_price_3y", food_code=3, year=2015) == (2, 20.5)


def test_price_growth(spark, golden):
    assert _tuples(prices.top_price_rises(spark, golden, k=2)) == [
        (1, 1, 2011, 22.0, 27.0, pytest.approx(500 / 22)), (2, 2, 2011, 15.0, 18.0, pytest.approx(20.0))]
    # 31 to 33 in two years: 1.03175 a year
    assert _only(prices.food_price_cagr(spark, golden), "first_year", "last_year", "cagr_pct",
                 food_code=4) == (2013, 2015, pytest.approx(3.1754, abs=1e-3))
    # 22/20, 15/15 and 24/25 average 1.02; Wine has no price in the base year
    assert _only(prices.basket_price_index(spark, golden), "n_foods", "price_index", year=2011) == (3, pytest.approx(102.0))


def test_wage_series(spark, golden):
    streaks = wages.wage_decline_streaks(spark, golden)
    columns = ["n_falls", "longest_streak", "streak_start", "streak_end"]
    assert _only(streaks, *columns, industry_code="A") == (1, 1, 2014, 2015)
    assert _only(streaks, *columns, industry_code="B") == (1, 1, 2011, 2012)
    assert _only(wages.wage_inequality_across_industries(spark, golden), "n_industries", "max_min_ratio", "mean_wage", "cv",
                 year=2010) == (2, 1.5, 25000.0, pytest.approx(0.2))
    ranking = wages.industry_wage_ranking(spark, golden)
    assert _only(ranking, "wage_rank", industry_code="B", year=2010) == (1,)
    growth = wages.industry_wage_growth_first_last(spark, golden)
    assert _only(growth, "first_year", "last_year", "growth_pct", industry_code="B") == (2010, 2015, pytest.approx(20.0))
    assert _only(wages.industry_wage_changes(spark, golden), "direction", industry_code="A", year_from=2011) == ("flat",)


def test_snapshots_and_restatements(spark, golden):
    """By the end of 2011 two years are known, three foods and two industries each; 2012 adds six rows."""
    known = revisions.panel_as_of_snapshot(spark, golden, as_of="2011-12-31", country=HOME)
    assert sorted(r.year for r in known.collect()) == [2010] * 6 + [2011] * 6
    diff = revisions.panel_restatement_diff(spark, golden, as_of_a="2011-12-31", as_of_b="2012-12-31", country=HOME)
    assert [r.year for r in diff.collect()] == [2012] * 6
