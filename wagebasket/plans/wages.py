"""Analyses of payroll reports: wage series, rankings, streaks, headcounts and
the current version of each corrected report.

A report is identified by reporter, year, quarter, value type, calculation and
industry; later rows with the same identity are corrections. Most wage
analyses count every version, as the panel wage does; headcounts and the quality
report use the current version only. The current version is one aggregation
keyed by report identity (no hot key: each report has a handful of versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.functions.expressions import exact_mean, growth_pct, ratio
from wagebasket.operators.series import first_and_last, linear_trend, next_year_pairs
from wagebasket.plans.observations import (HEADCOUNT_VALUE_TYPE, PER_FTE, PER_HEAD, WAGE_VALUE_TYPE,
                                           annual_wages, known_industries, wage_reports)
from wagebasket.sources.buckets import store_bucketed
from wagebasket.sources.change_files import append_changes, live_folders, replace_base
from wagebasket.sources.schemas import PAYROLL
from wagebasket.sources.tables import Sources, fresh_folder, materialize, table_root

REPORT_KEY = ["reporter_id", "payroll_year", "payroll_quarter", "value_type_code", "calculation_code",
              "industry_branch_code"]
PAYROLL_COLUMNS = [f.name for f in PAYROLL.fields]


def _names(industries: DataFrame) -> DataFrame:
    return industries.select(F.col("code").alias("industry_code"), F.col("name").alias("industry_name"))


def _w(src: Sources) -> DataFrame:
    return annual_wages(src.payroll, src.industry_branches)


# ---------------------------------------------------------------- report versions

def current_versions(reports: DataFrame) -> DataFrame:
    """Latest version of each report: latest reported_at, then largest payroll_id.

    NULL key parts count as equal. A report has a handful of versions, so the
    window needs one shuffle and one sort, and no partition of it is large.
    """
    latest_first = Window.partitionBy(*REPORT_KEY).orderBy(F.col("reported_at").desc(), F.col("payroll_id").desc())
    return reports.select(*PAYROLL_COLUMNS, F.row_number().over(latest_first).alias("_version")) \
        .where(F.col("_version") == 1).drop("_version")


def merge_report_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of reports into a current-version table.

    A report is replaced only by a later version, and merging the same batch
    again changes nothing, so batches may be retried.
    """
    return current_versions(current.select(*PAYROLL_COLUMNS).unionByName(batch.select(*PAYROLL_COLUMNS)))


COMPACT_AFTER = 16


def report_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every report merged under ``path``, from the compacted table and the changes since."""
    base, changes = live_folders(spark, path)
    folders = [*([base] if base else []), *changes.values()]
    if not folders:
        return spark.createDataFrame([], PAYROLL)
    stored = spark.read.schema(PAYROLL).parquet(*folders)
    return current_versions(stored) if changes else stored


def compact_report_table(spark: SparkSession, path: str) -> None:
    """Store the current version of every report as the new base; reading gives the same rows before and after."""
    _, changes = live_folders(spark, path)
    if changes:
        replace_base(report_table(spark, path), path, max(changes))


def merge_into_report_table(batch: DataFrame, path: str, batch_id: int, compact_after: int = COMPACT_AFTER) -> None:
    """Merge reports into the stored table at ``path`` by report key.

    Only the batch is written, as change files of its own; a batch that stopped
    half-way is simply merged again under its number. Whenever ``compact_after``
    batches have gathered, the table is compacted.
    """
    waiting = append_changes(current_versions(batch), path, batch_id)
    if waiting >= compact_after:
        compact_report_table(batch.sparkSession, path)


def payroll_corrections_upsert(spark: SparkSession, data_dir: str, batches: int = 2,
                               table_dir: str | None = None) -> DataFrame:
    """The current version of every payroll report, merged in ``batches`` steps of arrival into a new stored table."""
    payroll = Sources(spark, data_dir).payroll
    path = fresh_folder(table_root(spark, table_dir), "payroll-reports")
    arrived = F.unix_micros("reported_at")
    shares = [i / batches for i in range(1, batches)]
    cuts = payroll.agg(F.percentile_approx(arrived, shares)).first()[0] or [] if shares else []
    moments = [F.timestamp_micros(F.lit(cut)) for cut in sorted(set(cuts))]
    for number, (begin, end) in enumerate(zip([None, *moments], [*moments, None])):
        # reports without an arrival time come first
        late_enough = F.lit(True) if begin is None else F.col("reported_at") >= begin
        early_enough = F.lit(True) if end is None else F.col("reported_at") < end
        if begin is None and end is not None:
            early_enough = early_enough | F.col("reported_at").isNull()
        merge_into_report_table(payroll.where(late_enough & early_enough), path, number)
    return report_table(spark, path)


def payroll_versions_by_reporter(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current version of every payroll report, from a copy of the reports bucketed by reporter.

    A report's versions share their reporter, so finding the latest shuffles nothing
    once the reports are stored this way.
    """
    return current_versions(store_bucketed(Sources(spark, data_dir).payroll, "payroll", ["reporter_id"], root=table_dir))


def headcount_reports(payroll: DataFrame) -> DataFrame:
    """Current versions of headcount reports per head with an industry.

    Value type, calculation and industry are part of the report key, so
    filtering on them before choosing versions changes no report and keeps
    the other reports out of the shuffle; the value is tested afterwards,
    because a later NULL value replaces an earlier one.
    """
    return current_versions(payroll.where((F.col("value_type_code") == HEADCOUNT_VALUE_TYPE)
                                          & (F.col("calculation_code") == PER_HEAD)
                                          & F.col("industry_branch_code").isNotNull()))


def headcounts(current: DataFrame, industries: DataFrame) -> DataFrame:
    """Employees per industry and year: mean over quarters of the summed headcounts."""
    rows = current.where((F.col("value_type_code") == HEADCOUNT_VALUE_TYPE) & (F.col("calculation_code") == PER_HEAD)
                         & F.col("value").isNotNull() & F.col("industry_branch_code").isNotNull()) \
        .withColumnRenamed("industry_branch_code", "industry_code") \
        .join(known_industries(industries), "industry_code", "left_semi")
    per_quarter = rows.groupBy("industry_code", F.col("payroll_year").alias("year"), "payroll_quarter") \
        .agg(F.sum("value").alias("h"))
    return per_quarter.groupBy("industry_code", "year").agg(
        F.count("payroll_quarter").alias("n_quarters"),
        F.avg(F.when(F.col("payroll_quarter").isNotNull(), F.col("h").cast("double"))).alias("employees"))


def industry_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per industry and year from the current version of each headcount report."""
    src = Sources(spark, data_dir)
    return headcounts(headcount_reports(src.payroll), src.industry_branches)


def headcount_weighted_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly wage weighted by industry headcount, beside the unweighted mean.

    One read of the reports. Wage and headcount reports are aggregated per
    report together: wages keep the exact sum and count of every version,
    headcounts the value of the current version. Per industry and year the
    wage is the exact mean and the headcount the mean over quarters of the
    summed current values, as in :func:`headcounts`. Wages need no reporter, so
    theirs is left out and they collapse to a few rows before the shuffle.
    """
    src = Sources(spark, data_dir)
    kind = F.col("value_type_code")
    rows = src.payroll.where(kind.isin(WAGE_VALUE_TYPE, HEADCOUNT_VALUE_TYPE) & (F.col("calculation_code") == PER_HEAD)
                             & F.col("industry_branch_code").isNotNull()) \
        .join(known_industries(src.industry_branches).withColumnRenamed("industry_code", "industry_branch_code"),
              "industry_branch_code", "left_semi")
    is_wage = kind == WAGE_VALUE_TYPE
    reports = rows.withColumn("reporter_id", F.when(~is_wage, F.col("reporter_id"))).groupBy(*REPORT_KEY).agg(
        F.sum(F.when(is_wage, F.col("value"))).alias("_wage_sum"),
        F.count(F.when(is_wage, F.col("value"))).alias("_wage_n"),
        F.max_by(F.col("value"), F.struct("reported_at", "payroll_id")).alias("_current"))
    head = ~is_wage & F.col("_current").isNotNull()
    quarters = reports.groupBy(F.col("industry_branch_code").alias("industry_code"),
                               F.col("payroll_year").alias("year"), "payroll_quarter").agg(
        F.sum("_wage_sum").alias("_wage_sum"), F.sum("_wage_n").alias("_wage_n"),
        F.sum(F.when(head, F.col("_current"))).alias("h"))
    per_industry = quarters.groupBy("industry_code", "year").agg(
        ratio(F.sum("_wage_sum"), F.sum("_wage_n")).alias("avg_wage"),
        F.avg(F.when(F.col("payroll_quarter").isNotNull(), F.col("h").cast("double"))).alias("employees"))
    counted = per_industry.where(F.col("avg_wage").isNotNull() & (F.col("employees") > 0))
    return counted.groupBy("year").agg(
        F.count("*").alias("n_industries"),
        (F.sum(F.col("avg_wage") * F.col("employees")) / F.sum("employees")).alias("weighted_wage"),
        F.avg("avg_wage").alias("unweighted_wage"))


# ---------------------------------------------------------------- wage series

def quarterly_wages(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Mean wage per industry, year and quarter, every report version counted."""
    rows = wage_reports(payroll, industries).where(F.col("payroll_quarter").isNotNull())
    return rows.groupBy("industry_code", F.col("payroll_year").alias("year"), F.col("payroll_quarter").alias("quarter")) \
        .agg(exact_mean("value").alias("avg_wage"), F.count("*").alias("n_reports"))


def quarterly_industry_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wage per industry and quarter, every report version counted."""
    src = Sources(spark, data_dir)
    return quarterly_wages(src.payroll, src.industry_branches).join(_names(src.industry_branches), "industry_code").select(
        "industry_code", "industry_name", "year", "quarter", "avg_wage", "n_reports")


def growth_drivers(series: DataFrame) -> DataFrame:
    """Split the growth of the mean wage per employee into higher pay and moves between industries.

    ``series`` holds industry_code, year, wage and employees. Only industries with
    a wage and employees in both years of a pair count.
    """
    pairs = next_year_pairs(series.where(F.col("wage").isNotNull() & (F.col("employees") > 0)), ["industry_code"], ["wage", "employees"])
    by_pair = Window.partitionBy("year_from")  # one row per industry
    pairs = pairs.select("*", *[(F.col(f"employees_{end}") / F.sum(f"employees_{end}").over(by_pair)).alias(f"share_{end}")
                                for end in ("from", "to")])
    pairs = pairs.select("*", *[F.sum(F.col(f"share_{end}") * F.col(f"wage_{end}")).over(by_pair).alias(f"mean_{end}")
                                for end in ("from", "to")])
    share = lambda amount: F.when(F.col("mean_from") != 0, amount / F.col("mean_from") * 100)
    middle = lambda name: (F.col(f"{name}_from") + F.col(f"{name}_to")) / 2
    return pairs.select(
        "industry_code", "year_from", "year_to", (F.col("share_from") * 100).alias("share_from_pct"),
        (F.col("share_to") * 100).alias("share_to_pct"), "wage_from", "wage_to",
        share(middle("share") * (F.col("wage_to") - F.col("wage_from"))).alias("pay_pp"),
        share((F.col("share_to") - F.col("share_from")) * (middle("wage") - middle("mean"))).alias("move_pp"))


def wage_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mean wage grew because industries paid more or because people moved to better-paid ones."""
    src = Sources(spark, data_dir)
    wages = _w(src).select("industry_code", "year", F.col("avg_wage").alias("wage"))
    employees = headcounts(headcount_reports(src.payroll), src.industry_branches).select("industry_code", "year", "employees")
    series = materialize(wages.join(employees, ["industry_code", "year"]), "wages-and-employees")
    return growth_drivers(series).join(_names(src.industry_branches), "industry_code").select(
        "industry_code", "industry_name", "year_from", "year_to", "share_from_pct", "share_to_pct", "wage_from", "wage_to",
        "pay_pp", "move_pp")


def industry_wage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries ranked by annual wage within each year; ties share a rank."""
    src = Sources(spark, data_dir)
    w = _w(src).where(F.col("avg_wage").isNotNull()).join(_names(src.industry_branches), "industry_code")
    # one partition per year, holding one row per industry
    by_year = Window.partitionBy("year")
    return w.select("year", "industry_code", "industry_name", "avg_wage",
                    F.rank().over(by_year.orderBy(F.col("avg_wage").desc())).cast("int").alias("wage_rank"),
                    F.count("*").over(by_year).alias("n_industries"))


def _wage_pairs(src: Sources) -> DataFrame:
    w = _w(src).where(F.col("avg_wage").isNotNull())
    return next_year_pairs(w, ["industry_code"], ["avg_wage"])


def industry_wage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year-over-year wage change per industry, rises and falls alike."""
    src = Sources(spark, data_dir)
    pairs = _wage_pairs(src).join(_names(src.industry_branches), "industry_code")
    diff = F.col("avg_wage_to") - F.col("avg_wage_from")
    return pairs.select(
        "industry_code", "industry_name", "year_from", F.col("avg_wage_from").alias("wage_from"),
        F.col("avg_wage_to").alias("wage_to"), growth_pct("avg_wage_from", "avg_wage_to").alias("change_pct"),
        F.when(diff > 0, "rise").when(diff < 0, "fall").otherwise("flat").alias("direction"))


def matched_reporter_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage growth per industry among employers that report in both years, beside the growth over all reports.

    A fall among the same employers is a real one; a fall over all reports may
    come from a change in who reports.
    """
    src = Sources(spark, data_dir)
    by_reporter = wage_reports(current_versions(src.payroll), src.industry_branches).where(F.col("value").isNotNull()) \
        .groupBy("reporter_id", "industry_code", F.col("payroll_year").alias("year_from")) \
        .agg(exact_mean("value").alias("wage"))
    series = Window.partitionBy("reporter_id", "industry_code").orderBy("year_from")
    matched = by_reporter.withColumn("year_to", F.lead("year_from").over(series)) \
        .withColumn("next_wage", F.lead("wage").over(series)) \
        .where(F.col("year_to") == F.col("year_from") + 1) \
        .groupBy("industry_code", "year_from", "year_to").agg(
            F.count("*").alias("n_reporters"), F.count_if(F.col("next_wage") < F.col("wage")).alias("n_falling"),
            F.avg("wage").alias("wage_from"), F.avg("next_wage").alias("wage_to"))
    everyone = industry_wage_changes(spark, data_dir).select(
        "industry_code", "industry_name", "year_from", F.col("change_pct").alias("all_change_pct"))
    return matched.join(everyone, ["industry_code", "year_from"]).select(
        "industry_code", "industry_name", "year_from", "year_to", "n_reporters", "n_falling", "wage_from", "wage_to",
        growth_pct("wage_from", "wage_to").alias("matched_change_pct"), "all_change_pct")


def industry_wage_growth_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total wage growth of each industry from its first to its last year with a wage."""
    src = Sources(spark, data_dir)
    fl = first_and_last(_w(src), ["industry_code"], "avg_wage").join(_names(src.industry_branches), "industry_code")
    return fl.select("industry_code", "industry_name", "first_year", "last_year",
                     F.col("avg_wage_first").alias("wage_first"), F.col("avg_wage_last").alias("wage_last"),
                     growth_pct("avg_wage_first", "avg_wage_last").alias("growth_pct"))


def wage_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive yearly wage falls in each industry."""
    src = Sources(spark, data_dir)
    falls = _wage_pairs(src).where(F.col("avg_wage_to") < F.col("avg_wage_from")).select("industry_code", "year_from")
    # falls of one chain have consecutive start years, so start year minus position is constant
    per_industry = Window.partitionBy("industry_code").orderBy("year_from")
    chains = falls.withColumn("_chain", F.col("year_from") - F.row_number().over(per_industry))
    streaks = chains.groupBy("industry_code", "_chain").agg(
        F.count("*").cast("int").alias("length"), F.min("year_from").alias("start"),
        (F.max("year_from") + 1).alias("end"))
    best = streaks.groupBy("industry_code").agg(
        F.sum("length").cast("long").alias("n_falls"),
        F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), -F.col("start"))).alias("_best"))
    return best.join(_names(src.industry_branches), "industry_code").select(
        "industry_code", "industry_name", "n_falls", F.col("_best.length").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"), F.col("_best.end").alias("streak_end"))


def wage_inequality_across_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of annual wages across industries in each year."""
    w = _w(Sources(spark, data_dir)).where(F.col("avg_wage").isNotNull())
    agg = w.groupBy("year").agg(
        F.count("*").alias("n_industries"), F.min("avg_wage").alias("min_wage"), F.max("avg_wage").alias("max_wage"),
        F.avg("avg_wage").alias("mean_wage"), F.stddev_pop("avg_wage").alias("_sd"))
    return agg.select("year", "n_industries", "min_wage", "max_wage",
                      F.when(F.col("min_wage") > 0, F.col("max_wage") / F.col("min_wage")).alias("max_min_ratio"),
                      "mean_wage", ratio("_sd", "mean_wage").alias("cv"))


def fte_vs_headcount_wage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage per full-time equivalent against wage per head, per industry and year.

    One scan and one aggregation: both calculations are read together and
    averaged side by side, so an industry and year with either kind of report
    gets a row.
    """
    src = Sources(spark, data_dir)
    calc = F.col("calculation_code")
    rows = src.payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE) & calc.isin(PER_HEAD, PER_FTE)
                             & F.col("industry_branch_code").isNotNull()) \
        .withColumnRenamed("industry_branch_code", "industry_code") \
        .join(known_industries(src.industry_branches), "industry_code", "left_semi")
    both = rows.groupBy("industry_code", F.col("payroll_year").alias("year")).agg(
        exact_mean(F.when(calc == PER_HEAD, F.col("value"))).alias("wage_per_head"),
        exact_mean(F.when(calc == PER_FTE, F.col("value"))).alias("wage_per_fte"))
    return both.select("industry_code", "year", "wage_per_head", "wage_per_fte",
                       ratio("wage_per_fte", "wage_per_head").alias("ratio"))


def economy_wide_vs_industry_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy-wide wage (reports without an industry) against the mean over industries.

    One read of the wage reports: each row is marked economy-wide (no
    industry) or as one known industry's, wages are averaged per industry code
    and year, and one aggregation per year takes both figures.
    """
    src = Sources(spark, data_dir)
    known = known_industries(src.industry_branches).distinct().withColumn("_known", F.lit(True))
    rows = src.payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE) & (F.col("calculation_code") == PER_HEAD)) \
        .withColumnRenamed("industry_branch_code", "industry_code") \
        .join(known, "industry_code", "left") \
        .where(F.col("industry_code").isNull() | F.col("_known").isNotNull())
    per_code = rows.groupBy("industry_code", F.col("payroll_year").alias("year")) \
        .agg(exact_mean("value").alias("w"))
    economy = F.col("industry_code").isNull()
    both = per_code.groupBy("year").agg(
        F.max(F.when(economy, F.col("w"))).alias("economy_wide"),
        F.avg(F.when(~economy, F.col("w"))).alias("industry_mean"))
    # every year left has an economy-wide or a known industry's report, so it gets its row
    return both.select(
        "year", "economy_wide", "industry_mean",
        (ratio(F.col("economy_wide") - F.col("industry_mean"), "industry_mean") * 100).alias("gap_pct"))


def wage_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yearly trend of each industry's wage and next year's forecast."""
    fit = linear_trend(_w(Sources(spark, data_dir)), ["industry_code"], "avg_wage")
    return fit.select("industry_code", "n_years", "slope", "intercept", "r_squared", "last_year", "forecast")


def approx_wage_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of reported wages per industry and year."""
    src = Sources(spark, data_dir)
    rows = wage_reports(src.payroll, src.industry_branches).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = rows.groupBy("industry_code", F.col("payroll_year").alias("year")).agg(
        F.count("*").alias("n_reports"), q.alias("_q"))
    return agg.select("industry_code", "year", "n_reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def payroll_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality counts of the raw payroll reports per year.

    One read of the reports: rows are marked against the lookups (small,
    de-duplicated, so a repeated lookup row cannot multiply a report), counted
    per report with map-side partial aggregation, and the per-report counts
    give both the row counts of the year and its superseded versions (every
    version of a report but the current one).
    """
    src = Sources(spark, data_dir)
    codes = src.payroll_codes.select("code").distinct()
    industries = src.industry_branches.select(F.col("code").alias("industry_branch_code")).distinct() \
        .withColumn("_known_industry", F.lit(True))
    p = src.payroll.join(industries, "industry_branch_code", "left")
    for c in ("value_type_code", "calculation_code", "unit_code"):
        p = p.join(codes.select(F.col("code").alias(c), F.lit(True).alias(f"_k_{c}")), c, "left")
    unknown_code = F.col("_k_value_type_code").isNull() | F.col("_k_calculation_code").isNull() \
        | F.col("_k_unit_code").isNull()
    reports = p.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("_versions"),
        F.count_if(F.col("value").isNull()).alias("_null_value"),
        F.count_if(unknown_code).alias("_unknown_code"),
        F.max("_known_industry").alias("_known_industry"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_versions")).otherwise(F.lit(0)))

    return reports.groupBy(F.col("payroll_year").alias("year")).agg(
        F.sum("_versions").alias("n_rows"),
        F.sum("_null_value").alias("n_null_value"),
        rows_where(F.col("industry_branch_code").isNull()).alias("n_null_industry"),
        rows_where(F.col("industry_branch_code").isNotNull() & F.col("_known_industry").isNull())
        .alias("n_unknown_industry"),
        rows_where(F.col("payroll_quarter").isNull()).alias("n_null_quarter"),
        F.sum("_unknown_code").alias("n_unknown_code"),
        F.sum(F.col("_versions") - 1).alias("n_superseded"))


def payroll_reporter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporters, reports and corrected reports of the wage series per industry and year.

    How many employers stand behind each annual wage, and how many of their
    reports were corrected, to judge how representative and settled it is.
    """
    src = Sources(spark, data_dir)
    rows = wage_reports(src.payroll, src.industry_branches)
    reports = rows.groupBy("industry_code", "payroll_year", "reporter_id", "payroll_quarter") \
        .agg(F.count("*").alias("versions"))
    return reports.groupBy("industry_code", F.col("payroll_year").alias("year")).agg(
        F.countDistinct("reporter_id").alias("n_reporters"),
        F.count("*").alias("n_reports"),
        F.count_if(F.col("versions") > 1).alias("n_corrected"),
        F.sum("versions").alias("n_rows"))
