"""Structured Streaming jobs over the price feed and the payroll reports.

Each job reads Parquet files as they land in a source folder, keeps its state
in a checkpoint folder and writes results to tables beside it. All runs use
``availableNow`` triggers: they process what has landed, in micro-batches of
at most ``bytes_per_trigger`` (default: everything at once), and stop; starting again with the same work folder
resumes from the checkpoint, so a stop at any point neither loses nor repeats
rows.

Re-delivered price copies share ``obs_id`` and every column. They are recognised
by bitmaps of the ids seen so far, stored beside the results: one bit for each
observation instead of a key in a state store, exact however late a copy arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.bitmaps import bits_of, holds, stretch_of
from wagebasket.functions.expressions import MICROS_PER_DAY, ratio, utc_year
from wagebasket.plans.observations import PER_HEAD, WAGE_VALUE_TYPE
from wagebasket.plans.wages import merge_into_report_table, report_table
from wagebasket.sources.change_files import append_changes, compact_before, read_live
from wagebasket.sources.schemas import FOOD_PRICES, PAYROLL
from wagebasket.sources.tables import Sources, materialize

SEEN = "stretch long, seen binary"
SUMS = "food_code int, year int, total decimal(38,2), n_values long, n_obs long"


def read_feed(spark: SparkSession, source_dir: str, schema, bytes_per_trigger: str | None = None) -> DataFrame:
    """Stream Parquet files landing in ``source_dir``, oldest file first."""
    stream = spark.readStream.schema(schema).option("latestFirst", "false")
    if bytes_per_trigger:
        stream = stream.option("maxBytesPerTrigger", bytes_per_trigger)
    return stream.parquet(source_dir)


def _merged_ids(seen: DataFrame) -> DataFrame:
    return seen.groupBy("stretch").agg(F.bitmap_or_agg("seen").alias("seen"))


def _merged_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("food_code", "year").agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_values").alias("n_values"),
                                                 F.sum("n_obs").alias("n_obs"))


def new_observations(batch: DataFrame, seen_dir: str, number: int) -> DataFrame:
    """The rows of micro-batch ``number`` that no earlier one held, stored; one row per obs_id.

    A micro-batch that is run again sees the same earlier ones. Rows without an
    obs_id are copies of each other only if all their columns agree, and only
    within a micro-batch.
    """
    seen = materialize(_merged_ids(read_live(batch.sparkSession, seen_dir, SEEN, number)), "seen-observations", seen_dir)
    once = batch.where("obs_id IS NOT NULL").dropDuplicates(["obs_id"]).unionByName(batch.where("obs_id IS NULL").distinct())
    fresh = once.withColumn("stretch", stretch_of(F.col("obs_id"))).join(seen, "stretch", "left") \
        .where(~holds(F.col("seen"), F.col("obs_id")) | F.col("obs_id").isNull()).select(batch.columns)
    return materialize(fresh, "new-observations", seen_dir)


def remember_observations(fresh: DataFrame, seen_dir: str, number: int) -> None:
    """Store the ids of :func:`new_observations` once everything else of the micro-batch is written."""
    compact_before(fresh.sparkSession, seen_dir, SEEN, number, _merged_ids)
    ids = fresh.where("obs_id IS NOT NULL").groupBy(stretch_of(F.col("obs_id")).alias("stretch"))
    append_changes(ids.agg(bits_of(F.col("obs_id")).alias("seen")), seen_dir, number)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_annual_prices(spark: SparkSession, source_dir: str, data_dir: str, work_dir: str,
                         bytes_per_trigger: str | None = None) -> DataFrame:
    """Keep national annual prices per food current as the feed lands.

    Each micro-batch stores the sums and counts of its new observations per food
    code and year, so a row however late is counted in its own year, and rewrites
    the small annual table from all of them.
    Returns the annual table: year, food_code, food_name, avg_price, n_obs.
    """
    names = Sources(spark, data_dir).food_categories.select(F.col("code").alias("food_code"),
                                                            F.col("name").alias("food_name"))
    feed = read_feed(spark, source_dir, FOOD_PRICES, bytes_per_trigger)
    national = feed.where(F.col("region_code").isNull() & F.col("category_code").isNotNull())
    table, sums, seen = f"{work_dir}/annual_prices", f"{work_dir}/sums", f"{work_dir}/seen"

    def publish(batch: DataFrame, number: int) -> None:
        fresh = new_observations(batch, seen, number)
        totals = fresh.groupBy(F.col("category_code").alias("food_code"), utc_year("date_from").alias("year")).agg(
            F.sum("value").cast("decimal(38,2)").alias("total"), F.count("value").alias("n_values"), F.count("*").alias("n_obs"))
        compact_before(batch.sparkSession, sums, SUMS, number, _merged_sums)
        append_changes(totals, sums, number)
        remember_observations(fresh, seen, number)
        _merged_sums(read_live(batch.sparkSession, sums, SUMS)).join(names, "food_code") \
            .select("year", "food_code", "food_name", ratio("total", "n_values").alias("avg_price"), "n_obs") \
            .write.mode("overwrite").parquet(table)

    _run(national.writeStream.foreachBatch(publish), f"{work_dir}/checkpoint")
    return spark.read.parquet(table)


def stream_annual_wages(spark: SparkSession, source_dir: str, data_dir: str, work_dir: str,
                        bytes_per_trigger: str | None = None) -> DataFrame:
    """Keep annual wages per industry current as payroll reports land.

    Every report version counts. State: a running (sum, count) per industry
    and year. Returns: year, industry_code, industry_name, avg_wage, n_reports.
    """
    names = Sources(spark, data_dir).industry_branches.select(F.col("code").alias("industry_code"),
                                                              F.col("name").alias("industry_name"))
    feed = read_feed(spark, source_dir, PAYROLL, bytes_per_trigger)
    wages = feed.where((F.col("value_type_code") == WAGE_VALUE_TYPE) & (F.col("calculation_code") == PER_HEAD)
                       & F.col("industry_branch_code").isNotNull())
    totals = wages.groupBy(F.col("industry_branch_code").alias("industry_code"),
                           F.col("payroll_year").alias("year")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n_values"), F.count("*").alias("n_reports"))
    table = f"{work_dir}/annual_wages"

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.join(names, "industry_code").select(
            "year", "industry_code", "industry_name", ratio("total", "n_values").alias("avg_wage"), "n_reports")
        out.write.mode("overwrite").parquet(table)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{work_dir}/checkpoint")
    return spark.read.parquet(table)


def stream_observation_sink(spark: SparkSession, source_dir: str, work_dir: str, bytes_per_trigger: str | None = None) -> DataFrame:
    """Append each observation of the feed once to a raw Parquet table.

    A micro-batch's rows count once its folder is committed, so a restarted run
    neither loses nor duplicates rows. Returns the table.
    """
    sink, seen = f"{work_dir}/observations", f"{work_dir}/seen"

    def store(batch: DataFrame, number: int) -> None:
        fresh = new_observations(batch, seen, number)
        append_changes(fresh, sink, number)
        remember_observations(fresh, seen, number)

    _run(read_feed(spark, source_dir, FOOD_PRICES, bytes_per_trigger).writeStream.foreachBatch(store), f"{work_dir}/checkpoint")
    return read_live(spark, sink, FOOD_PRICES)


def stream_report_versions(spark: SparkSession, source_dir: str, work_dir: str,
                           bytes_per_trigger: str | None = None) -> DataFrame:
    """Merge payroll reports into a current-version table as they land.

    Each micro-batch is merged into the stored table by report key, so no state
    store is needed, an older version arriving late never wins, and a micro-batch
    that is run again after a stop gives the same table. Returns the table.
    """
    feed = read_feed(spark, source_dir, PAYROLL, bytes_per_trigger)
    table = f"{work_dir}/reports"
    _run(feed.writeStream.foreachBatch(lambda batch, number: merge_into_report_table(batch, table, number)),
         f"{work_dir}/checkpoint")
    return report_table(spark, table)


def stream_weekly_prices_with_quarantine(spark: SparkSession, source_dir: str, data_dir: str, work_dir: str,
                                         lateness: str = "28 days", bytes_per_trigger: str | None = None) -> DataFrame:
    """Weekly national prices per food from on-time rows; rows behind the watermark go to quarantine.

    Event time is ``date_from`` (the collection week). The watermark of a row is
    the latest week of all rows that arrived on earlier days minus ``lateness``,
    so it does not depend on how the feed is cut into micro-batches, as long as
    days land in order. Rows without an arrival time are on time and move no
    watermark. It is kept explicitly because Spark drops rows behind its
    own watermark silently and not always. Each distinct national observation is
    either on time, and added to its food and week, or behind the watermark, and
    kept in ``<work_dir>/late`` with the watermark it missed for reprocessing;
    never both. Every micro-batch writes its own folders, replaced on a retry.
    Returns the weekly table: food_code, week_start, avg_price, n_obs.
    """
    foods = Sources(spark, data_dir).food_categories.select(F.col("code").alias("category_code"))
    feed = read_feed(spark, source_dir, FOOD_PRICES, bytes_per_trigger) \
        .where(F.col("region_code").isNull() & F.col("category_code").isNotNull())
    marks = f"{work_dir}/marks"
    arrival_day = F.floor(F.unix_micros("recorded_at") / F.lit(MICROS_PER_DAY)).alias("arrival_day")

    def split(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = new_observations(batch, f"{work_dir}/seen", batch_id)
        batch.groupBy(arrival_day).agg(F.max("date_from").alias("latest_week")) \
            .write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")
        # one row per calendar day, so the running maximum fits one task
        earlier_days = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = session.read.parquet(marks).where((F.col("batch") <= batch_id) & F.col("arrival_day").isNotNull()) \
            .groupBy("arrival_day").agg(F.max("latest_week").alias("latest_week")) \
            .select("arrival_day", (F.max("latest_week").over(earlier_days) - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
        marked = batch.withColumn("arrival_day", arrival_day).join(watermarks, "arrival_day", "left").drop("arrival_day") \
            .withColumn("_late", F.coalesce(F.col("date_from") < F.col("watermark"), F.lit(False)))
        marked.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(f"{work_dir}/late/batch={batch_id}")
        marked.where(~F.col("_late")).join(foods, "category_code", "left_semi") \
            .groupBy("category_code", "date_from") \
            .agg(F.sum("value").alias("total"), F.count("value").alias("n_values"), F.count("*").alias("n_obs")) \
            .write.mode("overwrite").parquet(f"{work_dir}/weekly/batch={batch_id}")
        remember_observations(batch, f"{work_dir}/seen", batch_id)

    _run(feed.writeStream.foreachBatch(split), f"{work_dir}/checkpoint")
    parts = spark.read.parquet(f"{work_dir}/weekly")
    weekly = parts.groupBy("category_code", "date_from").agg(
        F.sum("total").alias("total"), F.sum("n_values").alias("n_values"), F.sum("n_obs").alias("n_obs"))
    return weekly.select(F.col("category_code").alias("food_code"), F.col("date_from").alias("week_start"),
                         ratio("total", "n_values").alias("avg_price"), "n_obs")


def late_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows a weekly price stream quarantined as behind its watermark."""
    return spark.read.parquet(f"{work_dir}/late")
