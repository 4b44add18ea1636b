"""Trend views over the weekly series: week-over-week growth, rolling sums per
province, and weekly price returns beside national cases.

Every window here runs over a weekly series: the national series has one row
per week, and the per-code and per-ticker series have one row per week of each
code or ticker, so a window partition is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.functions import month_start, share_pct, week_start
from indicata.operators import join_on_week, monthly_from_weekly, unpivot_periods
from indicata.plans import alignment, health, prices, reports

ROLLING_WEEKS = 4


def _change(col: str, prev: str) -> tuple:
    change = F.col(col) - F.col(prev)
    return change.alias("change"), share_pct(change, F.col(prev)).alias("pct_change")


def weekly_case_growth(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly new cases (observed weeks) beside the previous observed week:
    the change and the percentage change (NULL when the previous week is 0 or
    NULL)."""
    records = health.current_records(health.reports(spark, tables), ["change_cases"])
    nat = health.national_weekly(records, ["cases"])
    w = Window.orderBy("week_start")
    out = nat.withColumn("prev_cases", F.lag("cases_per_week").over(w))
    return out.select("week_start", "cases_per_week", "prev_cases",
                      *_change("cases_per_week", "prev_cases"))


def rolling_weekly_cases_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Per province code and week: the week's new cases and the sum over the four
    weeks ending with it (weeks without records count as nothing), with the number
    of weeks present in that span."""
    weekly = health.weekly_cases_by_province(spark, tables)
    day = F.unix_date("week_start")
    w = Window.partitionBy("code").orderBy(day).rangeBetween(-7 * (ROLLING_WEEKS - 1), 0)
    return weekly.select("code", "week_start", "cases_per_week",
                         F.sum("cases_per_week").over(w).alias("rolling_cases"),
                         F.count(F.lit(1)).over(w).alias("n_weeks"))


def close_return_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's weekly mean close, the previous week's (NULL when the ticker has
    no bars in it) and the return in percent, beside national weekly new
    cases (padding weeks included; weeks on one side only are dropped)."""
    close = prices.weekly_mean_close(spark, tables)
    w = Window.partitionBy("ticker").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    with_prev = close.withColumn("prev_avg_close", F.first("avg_close").over(w))
    ret = (F.try_divide(F.col("avg_close"), F.col("prev_avg_close")) - F.lit(1.0)) * F.lit(100)
    nat = health.national_weekly_cases(spark, tables).select("week_start", "cases_per_week")
    return join_on_week(with_prev, nat).select(
        "week_start", "ticker", "avg_close", "prev_avg_close", ret.alias("return_pct"),
        "cases_per_week")


def weekly_test_positivity_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Per province code and Friday week: new cases, tests, and cases per hundred
    tests (NULL when tests are 0 or missing)."""
    records = health.current_records(health.reports(spark, tables), ["change_cases", "change_tests"])
    weekly = health.weekly_by_province(records, ["cases", "tests"])
    return weekly.select("code", "week_start", "cases_per_week", "tests_per_week",
                         share_pct("cases_per_week", "tests_per_week").alias("positivity_pct"))


def sector_output_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Per sector label and month: the mean output of the label's lines, the previous
    month's (NULL when the label has no value in it) and the growth in percent.  The window runs over one row per label and month."""
    cells = reports.sector_cells(reports.sector_lines_table(spark, tables))
    monthly = (cells.groupBy(F.col("first_field").alias("label"), "month_start")
                    .agg(F.avg("value").alias("output"))
                    .where(F.col("output").isNotNull()))
    month = F.year("month_start") * 12 + F.month("month_start")
    prev = F.first("output").over(Window.partitionBy("label").orderBy(month).rangeBetween(-1, -1))
    out = monthly.withColumn("prev_output", prev)
    growth = (F.try_divide(F.col("output"), F.col("prev_output")) - F.lit(1.0)) * F.lit(100)
    return out.select("label", "month_start", "output", "prev_output", growth.alias("growth_pct"))


def sector_share_of_total(spark: SparkSession, tables: str) -> DataFrame:
    """Per sector label and month: the mean output of the label's lines, the
    report's total line for the month, and the share in percent (NULL when either
    is missing or the total is 0).  The total line is left out of the sectors; the
    total series is month-sized and broadcast."""
    lines = reports.sector_lines_table(spark, tables)
    cells = reports.sector_cells(lines)
    sectors = (cells.where(F.col("first_field") != reports.TOTAL_LABEL)
                    .groupBy(F.col("first_field").alias("label"), "month_start")
                    .agg(F.avg("value").alias("output")))
    total = reports.total_series(lines).drop("line_no")
    joined = sectors.join(F.broadcast(total), on="month_start", how="inner")
    return joined.select("label", "month_start", "output", "total_output",
                         share_pct("output", "total_output").alias("share_pct"))


def weekly_measures_vs_close(spark: SparkSession, tables: str) -> DataFrame:
    """All ten national weekly flows (observed weeks) beside each ticker's weekly
    mean close, for weeks present on both sides.  The national side has one row
    per week and is broadcast."""
    records = health.current_records(health.reports(spark, tables), health.CHANGE_FIELDS)
    national = health.national_weekly(records, health.MEASURES)
    close = prices.weekly_mean_close(spark, tables).select("ticker", "week_start", "avg_close")
    return join_on_week(close, national).select(
        "week_start", "ticker", "avg_close", *[f"{m}_per_week" for m in health.MEASURES])


def bar_gaps_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Weekdays (Monday to Friday) between each ticker's first and last bar that have
    no bar, one row per ticker and missing day: holes left by failed or short
    fetches (market holidays show up too).

    A ticker has at most one bar per day, so its list of days is bounded by its
    calendar span; the missing days are the set difference with the generated
    span, in one pass over the bars."""
    days = prices.bars(spark, tables).groupBy("ticker").agg(F.collect_list("obs_date").alias("days"))
    span = F.sequence(F.array_min("days"), F.array_max("days"))
    missing = days.select("ticker", F.explode(F.array_except(span, F.col("days"))).alias("obs_date"))
    return (missing.where(F.weekday("obs_date") < 5)
                   .select("ticker", "obs_date", (F.weekday("obs_date") + 1).cast("int")
                           .alias("iso_weekday")))


def province_monthly_measures_vs_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Each region's ten daily flows summed per month (whole Friday weeks in the month
    they start) beside its own regional jobless rate, for months in both."""
    weekly = health.weekly_measures_by_province(spark, tables)
    monthly = monthly_from_weekly(weekly, {f"monthly_{m}": f"{m}_per_week" for m in health.MEASURES},
                                  keys=["code"])
    rates = (reports.jobless_rate_table(spark, tables)
             .where(F.col("region") != reports.NATIONAL).withColumnRenamed("region", "code"))
    # The rate report does not grow with the data: broadcast it.
    return (monthly.join(F.broadcast(rates), on=["code", "month_start"], how="inner")
                   .select("code", "month_start", *[f"monthly_{m}" for m in health.MEASURES], "rate"))


def unit_reporting_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per unit and month of its records: the month's last reported day, the first
    publication of any document holding a record of that month, and the whole days
    between them (negative when a document was published before the month ended).
    Documents without a publication time are skipped for the first publication."""
    elems = health.report_elements(health.reports(spark, tables), [])
    per_month = (elems.groupBy("unit_id", F.trunc("obs_date", "month").alias("month_start"))
                      .agg(F.max("obs_date").alias("last_day"),
                           F.min("last_updated").alias("first_published")))
    return per_month.withColumn("lag_days",
                                F.datediff(F.to_date("first_published"), F.col("last_day")))


def ticker_weekly_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's weekly sample standard deviation of daily closes (NULL with
    fewer than two closes) and the number of closes, beside national weekly new
    cases (padding weeks included; weeks on one side only are dropped)."""
    closes = (prices.bars(spark, tables)
              .groupBy("ticker", week_start("obs_date").alias("week_start"))
              .agg(F.stddev_samp("close").alias("close_stddev"), F.count("close").alias("n_closes")))
    nat = health.national_weekly_cases(spark, tables).select("week_start", "cases_per_week")
    return join_on_week(closes, nat).select("week_start", "ticker", "close_stddev", "n_closes",
                                            "cases_per_week")


def code_revision_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per province code and month: the unit days of the current panel, how many of
    them had their case count changed by a later version, and that share in
    percent.  One shuffle by (unit, day) yields both the winning document's code
    and whether the versions disagree (NULL counts as a value of its own)."""
    elems = health.report_elements(health.reports(spark, tables), ["change_cases"]).repartition(
        "unit_id", "obs_date")
    version = F.struct("last_updated", "report_id")
    per_doc = elems.groupBy("unit_id", "obs_date", "report_id").agg(
        F.max("last_updated").alias("last_updated"), F.first("province").alias("province"),
        F.min("change_cases").alias("lo"), F.max("change_cases").alias("hi"),
        F.max(F.col("change_cases").isNull().cast("int")).alias("has_null"),
        F.max(F.col("change_cases").isNotNull().cast("int")).alias("has_value"))
    per_day = per_doc.groupBy("unit_id", "obs_date").agg(
        F.max_by("province", version).alias("province"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max("has_null").alias("has_null"), F.max("has_value").alias("has_value"))
    changed = (F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
               | ((F.col("has_null") == 1) & (F.col("has_value") == 1)))
    days = per_day.select(health.normalize_code("province").alias("code"),
                          F.trunc("obs_date", "month").alias("month_start"),
                          changed.cast("int").alias("revised")).where(F.col("code").isNotNull())
    out = days.groupBy("code", "month_start").agg(F.count(F.lit(1)).alias("n_unit_days"),
                                                  F.sum("revised").cast("bigint").alias("n_revised"))
    return out.withColumn("revised_pct", share_pct("n_revised", "n_unit_days"))


def late_documents_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Per province code and month of a document's last reported day: the documents
    (copies count once), how many were published more than 30 days (30 x 24 hours)
    after the start of that day, and that share in percent.  One narrow row per
    document; no records are exploded."""
    docs = health.reports(spark, tables).select(
        "report_id", health.normalize_code("province").alias("code"), "last_updated",
        F.array_max(F.col("data.date")).alias("last_date"))
    docs = docs.where(F.col("code").isNotNull() & F.col("last_date").isNotNull()) \
               .dropDuplicates(["report_id"])
    deadline = (F.col("last_date").cast(docs.schema["last_updated"].dataType)
                + F.expr(f"INTERVAL {health.LATE_AFTER_DAYS} DAYS"))
    late = F.coalesce(F.col("last_updated") > deadline, F.lit(False)).cast("int")
    out = (docs.groupBy("code", F.trunc("last_date", "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n_documents"), F.sum(late).cast("bigint").alias("n_late")))
    return out.withColumn("late_pct", share_pct("n_late", "n_documents"))


def indicator_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of weekly new cases and vaccine doses with each ticker's
    weekly mean close, and of monthly cases with total output and the jobless rate.

    Levels are paired, padding weeks included.  The coefficient is NULL with fewer than
    two pairs or when either side never changes."""
    records = health.current_records(health.reports(spark, tables), ["change_cases", "change_vaccinations"])
    national = health.padded_national_weekly(records, "cases", "vaccinations")
    weekly = join_on_week(prices.weekly_mean_close(spark, tables), national).select(
        F.lit("week").alias("period"), F.col("ticker").alias("series"), F.col("avg_close").alias("value"),
        F.col("cases_per_week").alias("cases"), F.col("vaccinations_per_week").alias("vaccinations"))
    weekly = unpivot_periods(weekly, ["period", "series", "value"], ["cases", "vaccinations"], "indicator", "level")
    monthly = alignment.monthly_cases_vs_macro(spark, tables).select(
        F.lit("month").alias("period"), F.lit("cases").alias("indicator"), F.col("monthly_cases").alias("level"),
        F.col("total_output").cast("double").alias("total_output"), "jobless_rate")
    monthly = unpivot_periods(monthly, ["period", "indicator", "level"], ["total_output", "jobless_rate"],
                              "series", "value")
    return _correlations(weekly.unionByName(monthly))


def _correlations(pairs: DataFrame) -> DataFrame:
    """Correlation of ``level`` and ``value`` per indicator, period and series."""
    both = F.col("level").isNotNull() & F.col("value").isNotNull()
    x, y = F.when(both, F.col("level").cast("double")), F.when(both, F.col("value"))
    out = pairs.groupBy("indicator", "period", "series").agg(
        F.count(x).alias("n_pairs"), F.covar_pop(x, y).alias("shared"),
        (F.stddev_pop(x) * F.stddev_pop(y)).alias("spread"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"))
    # Rounding may carry a perfect correlation just past 1.
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("shared", "spread")))
    return out.select("indicator", "period", "series", "n_pairs", F.when(F.col("varies"), within).alias("correlation"))


BASELINE_YEAR = 2019
VALUE_DECIMALS = 8


def downturn_and_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Every ticker's and sector's lowest month since 2020 against its 2019 mean, and the
    first month from then on that reached that mean again (NULL when none has).

    Monthly means are rounded to eight decimals before they are compared."""
    series = monthly_series_with_baseline(spark, tables).where("baseline is not null and trough is not null")
    back = F.filter("months", lambda m: (m.month >= F.col("trough.month")) & (m.value >= F.col("baseline")))
    return series.select(
        "kind", "name", "baseline", F.col("trough.month").alias("trough_month"),
        F.col("trough.value").alias("trough_value"),
        share_pct(F.col("trough.value") - F.col("baseline"), "baseline").alias("change_pct"),
        F.array_min(F.transform(back, lambda m: m.month)).alias("recovered_month"))


def monthly_series_with_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Every ticker's and sector's mean of 2019 (``baseline``), its later ``months`` with
    their mean values, and the lowest of them (``trough``).  A series has one value a month,
    so its list of months is bounded by the calendar."""
    closes = prices.bars(spark, tables).select(F.lit("ticker").alias("kind"), F.col("ticker").alias("name"),
                                               "obs_date", F.col("close").alias("value"))
    cells = reports.sector_cells(reports.sector_lines_table(spark, tables)).select(
        F.lit("sector").alias("kind"), F.col("label").alias("name"), F.col("month_start").alias("obs_date"),
        F.col("value").cast("double").alias("value"))
    monthly = (closes.unionByName(cells).groupBy("kind", "name", month_start("obs_date").alias("month"))
               .agg(F.avg("value").alias("value")).where("value is not null"))
    year = F.year("month")
    later = F.when(year > BASELINE_YEAR, F.struct(F.round("value", VALUE_DECIMALS).alias("value"), "month"))
    return (monthly.groupBy("kind", "name")
            .agg(F.round(F.avg(F.when(year == BASELINE_YEAR, F.col("value"))), VALUE_DECIMALS).alias("baseline"),
                 F.min(later).alias("trough"), F.collect_list(later).alias("months")))
