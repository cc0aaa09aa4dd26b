"""Stored tables: replacement, reruns, batches, snapshots and refresh."""

from pyspark.sql import functions as F

from wagebasket.plans import loading, panel, questions, report, revisions, wages
from wagebasket.sources.tables import Sources


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_panel_rerun_replaces_the_table(spark, small_dir, scratch_dir):
    first = _rows(panel.build_affordability_panel(spark, small_dir, table_dir=scratch_dir))
    second = _rows(panel.build_affordability_panel(spark, small_dir, table_dir=scratch_dir))
    assert first and first == second


def test_report_run_twice_gives_the_same_tables(spark, small_dir, scratch_dir):
    counts = dict(report.affordability_report_run(spark, small_dir, table_dir=scratch_dir).collect())
    again = dict(report.affordability_report_run(spark, small_dir, table_dir=scratch_dir).collect())
    assert counts == again
    assert counts["build_affordability_panel"] == panel.build_affordability_panel(spark, small_dir).count()
    assert counts["slowest_rising_foods"] == questions.slowest_rising_foods(spark, small_dir).count()
    assert counts["gdp_wage_price_changes"] == questions.gdp_wage_price_changes(spark, small_dir).count()
    assert len(counts) == 9


def test_corrections_merged_in_batches_equal_all_at_once(spark, small_dir):
    src = Sources(spark, small_dir)
    whole = _rows(wages.current_versions(src.payroll))
    years = sorted(r[0] for r in src.payroll.select(F.year("reported_at")).distinct().collect())
    table = src.payroll.limit(0)
    for y in years:
        batch = src.payroll.where(F.year("reported_at") == y)
        table = spark.createDataFrame(wages.merge_report_batch(table, batch).collect(), src.payroll.schema)
    assert _rows(table) == whole
    last = src.payroll.where(F.year("reported_at") == years[-1])
    assert _rows(wages.merge_report_batch(table, last)) == whole


def test_as_of_after_everything_is_the_full_panel(spark, small_dir):
    full = _rows(panel.build_panel(Sources(spark, small_dir)))
    assert _rows(revisions.panel_as_of_snapshot(spark, small_dir, as_of="2100-01-01T00:00:00")) == full


def test_later_snapshots_never_lose_panel_rows(spark, small_dir):
    key = ["year", "food_code", "industry_code"]
    early = revisions.panel_as_of_snapshot(spark, small_dir, as_of="2010-01-01T00:00:00").select(*key)
    late = revisions.panel_as_of_snapshot(spark, small_dir, as_of="2015-01-01T00:00:00").select(*key)
    assert early.count() > 0
    assert early.join(late, key, "left_anti").count() == 0


def test_restatement_diff_of_a_moment_with_itself_is_empty(spark, small_dir):
    diff = revisions.panel_restatement_diff(spark, small_dir, as_of_a="2014-01-01T00:00:00",
                                            as_of_b="2014-01-01T00:00:00")
    assert diff.count() == 0


def test_refresh_is_idempotent_and_equals_the_full_panel(spark, small_dir, scratch_dir):
    src = Sources(spark, small_dir)
    state = f"{scratch_dir}/state"
    revisions.initialize_panel_state(src, state, "2012-06-01T00:00:00")
    middle = revisions.refresh_panel_state(src, state, "2016-01-01T00:00:00")
    expected_middle = _rows(revisions.panel_as_of(src, "2015-12-31T23:59:59.999999"))
    assert _rows(middle) == expected_middle
    once = _rows(revisions.refresh_panel_state(src, state))
    twice = _rows(revisions.refresh_panel_state(src, state))
    assert once == twice == _rows(panel.build_panel(src))


def test_loaders_account_for_every_input_row(spark, small_dir, scratch_dir):
    src = Sources(spark, small_dir)
    clean = loading.load_price_observations(spark, small_dir, table_dir=scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/price_observations_quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    valid_rows = src.food_prices.count() - quarantine.count()
    copies = valid_rows - clean.count()
    assert 0 <= copies < 0.05 * valid_rows
    assert clean.select("obs_id").distinct().count() == clean.count()
    payroll_clean = loading.load_payroll_records(spark, small_dir, table_dir=scratch_dir)
    payroll_bad = spark.read.parquet(f"{scratch_dir}/payroll_records_quarantine")
    assert payroll_clean.count() + payroll_bad.count() == src.payroll.count()


def test_facts_after_a_default_refresh_are_not_lost(spark, small_dir, tmp_path):
    """Refresh with defaults, let the other half of the facts arrive, refresh again: the full panel."""
    import datetime as dt
    from pathlib import Path

    from pyspark.sql import functions as F

    from wagebasket.plans.panel import build_panel
    from wagebasket.plans.revisions import initialize_panel_state, refresh_panel_state

    full, state, growing = Sources(spark, small_dir), str(tmp_path / "state"), tmp_path / "data"
    growing.mkdir()
    for table in Path(small_dir).glob("*.parquet"):
        if table.stem not in ("food_prices", "payroll"):
            (growing / table.name).symlink_to(table)
    cut = F.lit(dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc))
    facts = {"food_prices": "recorded_at", "payroll": "reported_at"}
    for name, arrival in facts.items():
        getattr(full, name).where(F.col(arrival) < cut).write.parquet(str(growing / f"{name}.parquet"))
    src = Sources(spark, str(growing))
    initialize_panel_state(src, state, "2010-01-01")
    refresh_panel_state(src, state)
    for name, arrival in facts.items():
        getattr(full, name).where(F.col(arrival) >= cut).write.mode("append").parquet(str(growing / f"{name}.parquet"))
    assert _rows(refresh_panel_state(src, state)) == _rows(build_panel(full))


def test_moments_are_read_in_every_form():
    import datetime as dt

    from wagebasket.plans.revisions import parse_instant

    utc = dt.timezone.utc
    assert parse_instant("2016-01-01") == dt.datetime(2016, 1, 1, tzinfo=utc)
    assert parse_instant("2016-01-01T00:00:00-05:00") == dt.datetime(2016, 1, 1, 5, tzinfo=utc)
    assert parse_instant("2016-01-01T00:00:00Z") == parse_instant(dt.datetime(2016, 1, 1))
    assert parse_instant(dt.datetime(2016, 1, 1, tzinfo=utc)) == dt.datetime(2016, 1, 1, tzinfo=utc)


def test_study_passes_options_on_and_keeps_the_order(spark, small_dir, scratch_dir):
    from wagebasket.plans import questions, report

    results = report.run_study(spark, small_dir, table_dir=scratch_dir, order_by="year", base="previous", min_gap_pp=1.0)
    for name, single in (
            ("wage_declines_by_industry", questions.wage_declines_by_industry(spark, small_dir)),
            ("slowest_rising_foods", questions.slowest_rising_foods(spark, small_dir)),
            ("gdp_wage_price_changes", questions.gdp_wage_price_changes(spark, small_dir, order_by="year", base="previous"))):
        assert results[name].collect() == single.collect(), name
    outpacing = questions.prices_outpacing_wages(spark, small_dir, min_gap_pp=1.0)
    assert _rows(results["prices_outpacing_wages"]) == _rows(outpacing)


def test_cluster_refuses_tables_on_a_machine_of_its_own():
    """Stand-ins for sessions: the argument wins, then either checkpoint folder, then a shared warehouse."""
    from types import SimpleNamespace

    import pytest

    from wagebasket.sources.tables import table_root

    def session(master, checkpoint=None, context=None, warehouse="file:/home/me/spark-warehouse"):
        settings = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": warehouse}
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings[key] or default),
                               sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: context))

    assert table_root(session("yarn"), "hdfs:///tables/") == "hdfs:///tables"
    assert table_root(session("yarn", checkpoint="hdfs:///a", context="hdfs:///b")) == "hdfs:///a/wagebasket"
    assert table_root(session("yarn", context="hdfs:///b")) == "hdfs:///b/wagebasket"
    assert table_root(session("yarn", warehouse="s3a://bucket/w")) == "s3a://bucket/w/wagebasket"
    assert table_root(session("local[4]")) == "file:/home/me/spark-warehouse/wagebasket"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        table_root(session("yarn"))
