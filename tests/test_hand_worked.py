"""Analyses with results worked out by hand. All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from wagebasket.plans import basket, prices, questions, wages
from wagebasket.plans.panel import PANEL_COLUMNS
from wagebasket.sources.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc


def store(spark, folder, **tables):
    """Write source tables from dictionaries; columns left out are null, tables left out are empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture()
def two_years(spark):
    """Bread 20 then 30 a kilogram; milk 10 per half litre, not priced in 2011; mean wages 155 and 200."""
    foods = [(2010, 1, "Bread", 20.0, 1.0, "kg"), (2010, 2, "Milk", 10.0, 500.0, "ml"), (2011, 1, "Bread", 30.0, 1.0, "kg"),
             (2010, 3, "Eggs", 3.0, 10.0, "pc")]
    pay = {2010: [("A", 100.0), ("B", 210.0)], 2011: [("A", 200.0)]}
    panel = spark.createDataFrame([(y, 1.0, code, name, price, size, unit, wage, i, i) for y, code, name, price, size, unit in foods
                                   for i, wage in pay[y]], ", ".join(f"{c} {t}" for c, t in zip(PANEL_COLUMNS, [
                                       "int", "double", "int", "string", "double", "double", "string", "double", "string", "string"])))
    eaten = spark.createDataFrame([(1, 2000.0, "G "), (2, 1.5, "l"), (3, 1.0, "kg"), (9, 1.0, "kg"), (1, None, "g")],
                                  "category_code int, quantity double, unit string")
    return panel, eaten


def test_basket_costs_two_loaves_and_three_packs_of_milk(two_years):
    got = by_key(basket.basket_affordability(*two_years), "year")
    assert (got[2010,].n_items, got[2010,].n_stand_in, got[2010,].basket_cost, got[2010,].mean_wage, got[2010,].baskets) == (2, 0, 70.0, 155.0, 3)
    assert (got[2011,].n_items, got[2011,].n_stand_in, got[2011,].basket_cost, got[2011,].mean_wage, got[2011,].baskets) == (2, 1, 90.0, 200.0, 3)
    assert got[2011,].baskets_exact == pytest.approx(200 / 90)


def test_bread_alone_drives_the_basket(two_years):
    got = by_key(basket.cost_drivers(*two_years), "food_code", "year_from")
    assert set(got) == {(1, 2010), (2, 2010)}
    assert [got[1, 2010][c] for c in ("cost_from", "cost_to", "share_pct", "contribution_pp")] == pytest.approx([40, 60, 400 / 7, 200 / 7])
    assert [got[2, 2010][c] for c in ("cost_from", "cost_to", "share_pct", "contribution_pp")] == pytest.approx([30, 30, 300 / 7, 0])


def test_matched_reporters_leave_newcomers_out(spark, scratch_dir):
    """Reporter 1 falls from 100 to 90 (first filed as 500), 2 rises from 200 to 260, 3 is new in 2011."""
    reports = [(1, 2010, 1, 100, 1), (2, 2010, 1, 150, 1), (2, 2010, 2, 250, 1), (1, 2011, 1, 500, 1), (1, 2011, 1, 90, 2),
               (2, 2011, 1, 260, 1), (3, 2011, 1, 1000, 1)]
    payroll = [dict(payroll_id=n, reporter_id=r, payroll_year=y, payroll_quarter=q, value=Decimal(v), value_type_code=5958, unit_code=501,
                    calculation_code=100, industry_branch_code="A", reported_at=dt.datetime(y + 1, 1, day, tzinfo=UTC))
               for n, (r, y, q, v, day) in enumerate(reports)]
    folder = store(spark, scratch_dir, payroll=payroll, industry_branches=[dict(code="A", name="Farms")])
    row, = wages.matched_reporter_wage_growth(spark, folder).collect()
    assert (row.n_reporters, row.n_falling, row.wage_from, row.wage_to) == (2, 1, 150.0, 175.0)
    assert row.matched_change_pct == pytest.approx(25 / 150 * 100)
    assert row.all_change_pct == pytest.approx((1850 / 4 - 500 / 3) / (500 / 3) * 100)


def test_january_is_cheap(spark):
    """2010: 10 and 30 around a mean of 20; 2011: January alone is its year's mean."""
    monthly = spark.createDataFrame([(1, 2010, 1, 10.0), (1, 2010, 2, 30.0), (1, 2011, 1, 20.0)], "food_code int, year int, month int, avg_price double")
    got = by_key(prices.seasonal_index(monthly), "month")
    assert {k[0]: (r.n_years, r.seasonal_index) for k, r in got.items()} == {1: (2, 75.0), 2: (1, 150.0)}


def test_wages_grow_twice_as_fast_as_gdp_plus_one(spark):
    """GDP grows by 10, 20 and 30 %, wages by 21, 41 and 61 %."""
    rows, gdp, wage = [(2010, 100.0, 100.0, 7.0)], 100.0, 100.0
    for i in (1, 2, 3):
        gdp, wage = gdp * (1 + i / 10), wage * (1.01 + i / 5)
        rows.append((2010 + i, gdp, wage, 7.0 * i))
    got = by_key(questions.growth_elasticity(spark.createDataFrame(rows, "year int, gdp double, avg_wage double, avg_price double")), "target")
    assert [got["wage",][c] for c in ("n_years", "slope", "intercept", "r_squared")] == pytest.approx([3, 2.0, 1.0, 1.0])
