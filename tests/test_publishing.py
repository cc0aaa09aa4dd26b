"""Named tables and views, cleaned-input runs, and reports merged into a stored table."""

from pyspark.sql import functions as F

from wagebasket.plans import catalog, panel, questions, revisions, sensitivity, wages
from wagebasket.sources import change_files
from wagebasket.sources.tables import Sources
from wagebasket.streaming.feeds import late_rows, stream_report_versions, stream_weekly_prices_with_quarantine


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_findings_on_cleaned_reports(spark, small_dir):
    """Kept, new and lost wage falls, counted by hand from two panels."""
    result = {(r["scenario"], r["answer"]): (r["n_kept"], r["n_new"], r["n_lost"])
              for r in sensitivity.study_sensitivity_run(spark, small_dir).collect()}
    assert len(result) == 20
    src = Sources(spark, small_dir)
    before, after = (
        {(r["industry_code"], r["year_from"]) for r in questions.wage_declines(panel.build_panel(src, payroll=rows)).collect()}
        for rows in (src.payroll, wages.current_versions(src.payroll)))
    assert result["reports", "wage_declines_by_industry"] == (len(before & after), len(after - before), len(before - after))
    assert result["prices", "wage_declines_by_industry"] == (len(before), 0, 0)
    assert result["reports", "slowest_rising_foods"][1:] == (0, 0)
    assert all(counts[1:] == (0, 0) for (scenario, _), counts in result.items() if scenario == "published")


def test_reports_merge_into_the_stored_table(spark, small_dir, scratch_dir):
    """Newest reports first, then the older ones, the last batch twice: the same table."""
    payroll = Sources(spark, small_dir).payroll
    whole = _rows(wages.current_versions(payroll))
    year = F.year("reported_at")
    batches = [payroll.where(year >= 2015), payroll.where(year < 2008), payroll.where((year >= 2008) & (year < 2015))]
    table = f"{scratch_dir}/reports"
    for number, batch in enumerate([*batches, batches[-1]]):
        wages.merge_into_report_table(batch, table, number)
    assert _rows(wages.report_table(spark, table)) == whole
    wages.merge_into_report_table(batches[-1], table, 3)
    assert _rows(wages.report_table(spark, table)) == whole
    for count in (1, 3):
        assert _rows(wages.payroll_corrections_upsert(spark, small_dir, batches=count)) == whole


def test_compaction_and_stopped_merges_change_no_row(spark, small_dir, scratch_dir):
    """The same rows before, during and after compaction; a merge that stopped before its commit is never read."""
    payroll, table = Sources(spark, small_dir).payroll, f"{scratch_dir}/reports"
    assert wages.report_table(spark, table).count() == 0
    for number in range(5):
        wages.merge_into_report_table(payroll.where(F.col("payroll_id") % 5 == number), table, number, compact_after=3)
    whole = _rows(wages.current_versions(payroll))
    before = wages.report_table(spark, table)
    base, changes = change_files.live_folders(spark, table)
    assert base and sorted(changes) == [3, 4]
    payroll.withColumn("value", F.lit(1).cast("decimal(18,2)")).write.parquet(f"{table}/changes/5-stopped")
    assert _rows(wages.report_table(spark, table)) == whole
    wages.compact_report_table(spark, table)
    assert _rows(before) == whole and _rows(wages.report_table(spark, table)) == whole
    assert change_files.live_folders(spark, table)[1] == {} and len(change_files.superseded_folders(spark, table)) == 6
    wages.merge_into_report_table(payroll.where(F.col("payroll_id") % 5 == 4), table, 4)
    assert change_files.live_folders(spark, table)[1] == {}


def test_refresh_counts_facts_without_an_arrival_time(spark, small_dir, scratch_dir):
    sources = Sources(spark, small_dir)
    for name in ("food_prices", "payroll", "food_categories", "industry_branches", "economies"):
        rows, arrival = getattr(sources, name), {"food_prices": "recorded_at", "payroll": "reported_at"}.get(name)
        if arrival:
            lost = F.pmod(F.xxhash64(rows.columns[0]), F.lit(10)) == 0
            rows = rows.withColumn(arrival, F.when(~lost, F.col(arrival)))
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    refreshed = revisions.incremental_panel_refresh(spark, scratch_dir)
    assert _rows(refreshed) == _rows(panel.build_affordability_panel(spark, scratch_dir))


def test_report_stream_resumes(spark, small_dir, scratch_dir):
    payroll = Sources(spark, small_dir).payroll
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    for part in (F.year("reported_at") >= 2012, F.year("reported_at") < 2012):
        payroll.where(part).write.mode("append").parquet(landing)
        table = stream_report_versions(spark, landing, work)
    assert _rows(table) == _rows(wages.current_versions(payroll))


def test_reports_without_a_year_survive_later_batches(spark, small_dir, scratch_dir):
    reports = Sources(spark, small_dir).payroll.where("payroll_year = 2010") \
        .withColumn("payroll_year", F.lit(None).cast("int"))
    for number in range(2):
        wages.merge_into_report_table(reports.where(F.col("payroll_id") % 2 == number), f"{scratch_dir}/reports", number)
    assert _rows(wages.report_table(spark, f"{scratch_dir}/reports")) == _rows(wages.current_versions(reports))


def test_observations_without_an_arrival_time_are_counted(spark, small_dir, scratch_dir):
    sources = Sources(spark, small_dir)
    known = sources.food_categories.select(F.col("code").alias("category_code"))
    sources.food_prices.where("region_code IS NULL").join(known, "category_code", "left_semi").dropDuplicates(["obs_id"]) \
        .withColumn("recorded_at", F.when(F.xxhash64("obs_id") % 2 == 0, F.col("recorded_at"))) \
        .write.parquet(f"{scratch_dir}/landing")
    weekly = stream_weekly_prices_with_quarantine(spark, f"{scratch_dir}/landing", small_dir, f"{scratch_dir}/work")
    counted = weekly.agg(F.sum("n_obs")).first()[0] + late_rows(spark, f"{scratch_dir}/work").count()
    assert counted == spark.read.parquet(f"{scratch_dir}/landing").count() > 0
