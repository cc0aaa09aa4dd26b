"""Running totals and seen observations: late rows, copies delivered again, repeated refreshes."""

import random

from pyspark.sql import functions as F

from wagebasket.functions.bitmaps import bits_of, holds, stretch_of
from wagebasket.plans import panel, running_totals
from wagebasket.sources import change_files
from wagebasket.sources.schemas import FOOD_PRICES
from wagebasket.sources.tables import Sources
from wagebasket.streaming import feeds


def _rows(df):
    return sorted(map(str, df.collect()))


def test_bitmaps_hold_their_numbers_and_no_other(spark):
    draw = random.Random(2)
    inside = {draw.randrange(-100_000, 10 ** 12 if i % 2 else 100_000) for i in range(2000)} | {0, -1, 32767, 32768}
    maps = spark.createDataFrame([(i,) for i in inside], "n long").groupBy(stretch_of(F.col("n")).alias("stretch")) \
        .agg(bits_of(F.col("n")).alias("bits"))
    asked = sorted(inside | {i + 1 for i in inside} | {i + 32768 for i in inside})
    found = spark.createDataFrame([(i,) for i in asked], "n long").withColumn("stretch", stretch_of(F.col("n"))) \
        .join(maps, "stretch", "left").where(holds(F.col("bits"), F.col("n"))).select("n").collect()
    assert {r.n for r in found} == inside


def test_refreshes_from_new_facts_equal_the_full_panel(spark, small_dir, scratch_dir):
    """Half of the prices are delivered twice, a refresh is repeated, and totals are compacted on the way."""
    src, path = Sources(spark, small_dir), f"{scratch_dir}/totals"
    whole = _rows(panel.build_panel(src))
    part = F.pmod(F.xxhash64("obs_id"), F.lit(4))
    for number, parts in enumerate([[0, 1], [1, 2], [0, 2, 3], []]):
        reports = src.payroll.where(F.col("payroll_id") % 4 == number)
        for _ in range(2 if number == 1 else 1):
            running_totals.fold_in(src.food_prices.where(part.isin(parts)), reports, path, number, compact_after=2)
    assert _rows(running_totals.panel_from_totals(src, path)) == whole
    assert _rows(running_totals.panel_from_running_totals(spark, small_dir, table_dir=scratch_dir)) == whole


def test_merged_sketches_stay_within_their_error(spark, scratch_dir, small_dir):
    """20,000 made-up prices in five refreshes: each quartile's rank is within 1.5 %."""
    src, path = Sources(spark, small_dir), f"{scratch_dir}/totals"
    prices = spark.range(20_000).select(
        F.col("id").alias("obs_id"), ((F.col("id") * 7919 % 20_000 + 1) / 100).cast("decimal(18,2)").alias("value"),
        F.lit(410110).alias("category_code"), F.lit("2010-05-03").cast("timestamp").alias("date_from"), F.lit(None).cast("string").alias("region_code"))
    for number in range(5):
        running_totals.fold_in(prices.where(F.col("obs_id") % 5 == number), src.payroll.limit(0), path, number)
    row = running_totals.quartiles_from_totals(src, path).first()
    assert row.n_values == 20_000
    for got, share in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
        assert abs(got / 200 - share) <= 0.015


def test_no_copy_gets_through_however_late(spark, small_dir, scratch_dir):
    prices = Sources(spark, small_dir).food_prices
    for number in range(3):
        prices.where(F.col("obs_id") % 3 <= number).write.mode("append").parquet(f"{scratch_dir}/landing")
        table = feeds.stream_observation_sink(spark, f"{scratch_dir}/landing", f"{scratch_dir}/job")
    assert _rows(table) == _rows(prices.select([f.name for f in FOOD_PRICES.fields]).distinct())


def test_a_batch_that_runs_again_after_compaction_keeps_its_rows(spark, scratch_dir):
    """Twenty small batches; the last one stopped after its ids were stored and runs again."""
    rows = spark.range(200).select(F.col("id").alias("obs_id"), F.lit(1).alias("value"))
    for number in range(20):
        batch = rows.where(F.col("obs_id") % 20 <= number)
        fresh = feeds.new_observations(batch, f"{scratch_dir}/seen", number)
        assert sorted(r.obs_id % 20 for r in fresh.collect()) == [number] * 10
        feeds.remember_observations(fresh, f"{scratch_dir}/seen", number)
    again = feeds.new_observations(rows, f"{scratch_dir}/seen", 19)
    assert again.count() == 10 and change_files.live_folders(spark, f"{scratch_dir}/seen")[0]
