"""Health report jobs: landing, the current daily panel, weekly series per
province and nationally, latest snapshots and shares, and data checks.

Input: ``health_reports``, one row per fetched document (one reporting unit's
daily records for one month) with ``report_id``, ``unit_id``, ``province``,
``last_updated`` and ``data``, an array of daily records holding ten daily flows
(``change_<m>``) and ten running levels (``total_<m>``).

A unit's day may be reported by several documents (revisions, repeated
deliveries).  The *current* record of a (unit, day) is the element from the
document with the latest ``last_updated`` (NULL counts as oldest), then the
largest ``report_id``.  Every panel-based job starts from those records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from indicata.functions import month_start, normalize_code, share_pct, week_start
from indicata.operators import (
    explode_records, keep_latest, pad_weeks_before, project_fields, weekly_sum_by_key,
)
from indicata.sources import read_json, read_table

# The ten measures of a daily record, in report order.
MEASURES = ("cases", "fatalities", "tests", "hospitalizations", "criticals",
            "recoveries", "vaccinations", "vaccinated", "boosters_1", "vaccines_distributed")
CHANGE_FIELDS = tuple(f"change_{m}" for m in MEASURES)
TOTAL_FIELDS = tuple(f"total_{m}" for m in MEASURES)
RECORD_FIELDS = CHANGE_FIELDS + TOTAL_FIELDS
PANEL_COLUMNS = ("unit_id", "obs_date", "code", "report_id") + RECORD_FIELDS

# The national weekly series is preceded by zero weeks from the first Friday of
# 2016 up to the week holding 2020-01-23, so that early months survive later
# inner joins with monthly statistics.
PAD_START = "2016-01-01"
PAD_LAST_DAY = "2020-01-23"

DEFAULT_REGION_NAME = "Common"

# The fixed nested schema of a report document.  JSON documents are read with it
# (absent fields are NULL) instead of inferring one.
RECORD_SCHEMA = StructType([StructField("date", DateType())]
                           + [StructField(f, LongType()) for f in RECORD_FIELDS])
REPORT_SCHEMA = StructType([
    StructField("report_id", LongType()), StructField("unit_id", LongType()),
    StructField("province", StringType()), StructField("last_updated", TimestampNTZType()),
    StructField("data", ArrayType(RECORD_SCHEMA)),
])


def reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "health_reports")


def read_report_documents(spark: SparkSession, path: str) -> DataFrame:
    """Report documents as JSON Lines, read with the fixed nested schema."""
    return read_json(spark, path, REPORT_SCHEMA)


def region_names(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "region_names")


# --------------------------------------------------------------------------- core

def report_elements(docs: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Every dated element of every document, with the document's metadata.
    Only ``fields`` are read from the nested records."""
    elements = explode_records(docs, "data", ["date", *fields],
                               keep=["report_id", "unit_id", "province", "last_updated"])
    return (elements.withColumnRenamed("date", "obs_date")
                    .where(F.col("obs_date").isNotNull()))


def current_records(docs: DataFrame, fields: Sequence[str] = RECORD_FIELDS,
                    cluster_by_unit: bool = False, cluster_by_month: bool = False) -> DataFrame:
    """One row per (unit_id, obs_date): the current version of that day, with
    ``code`` (the winning document's province, trimmed and upper-cased, NULL when
    blank), ``report_id``, ``last_updated`` and the requested record fields.

    ``cluster_by_unit`` shuffles the elements by unit instead of by unit and day,
    for callers that go on with per-unit work (a window over a unit's days, a
    per-unit latest row): the same shuffle then serves both steps.  A unit holds
    at most one element per day and document, so its rows are bounded by the
    calendar span times the number of revisions.

    ``cluster_by_month`` shuffles them by unit and month.  A document's records then stay
    next to each other and take less than half the space in the shuffle."""
    # Shuffled before anything sorts them: Spark would otherwise also sort them where they
    # are read, and a task that explodes a whole file would hold all its records.
    elements, keys = report_elements(docs, fields), ["unit_id", "obs_date"]
    if cluster_by_month:
        # The number is given because Spark would merge such small partitions by their size
        # until a task had more records to sort.
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        elements = elements.withColumn("month", F.trunc("obs_date", "month")).repartition(partitions, "unit_id", "month")
        keys = ["unit_id", "month", "obs_date"]
    else:
        elements = elements.repartition("unit_id", *(() if cluster_by_unit else ("obs_date",)))
    latest = keep_latest(elements, keys, [F.col("last_updated").desc_nulls_last(), F.col("report_id").desc()]).drop("month")
    return latest.withColumn("code", normalize_code("province")).drop("province")


def with_code(records: DataFrame) -> DataFrame:
    """Records whose code is known (NULL and blank codes left out)."""
    return records.where(F.col("code").isNotNull())


def _per_week(measures: Sequence[str]) -> dict[str, str]:
    return {f"{m}_per_week": f"change_{m}" for m in measures}


def weekly_by_province(records: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per code and Friday week: the sum of each daily flow (NULL when all NULL)."""
    return weekly_sum_by_key(with_code(records), "code", "obs_date", _per_week(measures))


def national_weekly(records: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per Friday week over every record, whatever its code."""
    return weekly_sum_by_key(records, [], "obs_date", _per_week(measures))


def padded_national_weekly(records: DataFrame, *measures: str) -> DataFrame:
    """The national weekly series of the measures, preceded by zero weeks (see
    ``PAD_START``), with ``is_padding`` marking the zero rows."""
    return pad_weeks_before(national_weekly(records, measures), PAD_START,
                            week_start(F.lit(PAD_LAST_DAY).cast("date")), list(_per_week(measures)))


def training_table(docs: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """Date and cumulative levels per unit and day (as doubles), from documents."""
    levels = levels or TRAINING_LEVELS
    return training_columns(current_records(docs, list(levels.values())), levels)


def training_columns(records: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """``training_table`` from records that are already resolved."""
    named = {name: F.col(src).cast("double") for name, src in (levels or TRAINING_LEVELS).items()}
    return project_fields(records, {"unit_id": "unit_id", "obs_date": "obs_date", **named})


def _records(spark, tables, fields, cluster_by_unit=False, cluster_by_month=False):
    return current_records(reports(spark, tables), fields, cluster_by_unit, cluster_by_month)


# ------------------------------------------------------------------ query jobs

def land_health_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Valid documents, one row per ``report_id``, with their record count and the
    date range they cover.  A document is valid when its province is not blank,
    ``last_updated`` is set and ``data`` holds at least one record; the others go
    to the quarantine (see ``quarantined_reports``)."""
    docs = document_summary(reports(spark, tables))
    return (docs.where(F.col("reason").isNull()).drop("reason")
                .dropDuplicates(["report_id"]))


def document_summary(docs: DataFrame) -> DataFrame:
    """Per document row: code, record count, first and last record date, and the
    quarantine ``reason`` (NULL for a valid document).  Narrow: no shuffle."""
    dates = F.col("data.date")
    return docs.select(
        "report_id", "unit_id", normalize_code("province").alias("code"), "last_updated",
        F.size("data").cast("int").alias("n_records"), F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"), quarantine_reason().alias("reason"))


def quarantine_reason():
    """Why a document cannot be landed, or NULL when it is valid."""
    return (F.when(normalize_code("province").isNull(), F.lit("blank_province"))
             .when(F.col("last_updated").isNull(), F.lit("no_last_updated"))
             .when(F.coalesce(F.size("data") <= 0, F.lit(True)), F.lit("no_records")))


def quarantined_reports(docs: DataFrame) -> DataFrame:
    """Invalid documents with the reason, one row per ``report_id``."""
    return (docs.select("report_id", "unit_id", "province", "last_updated",
                        quarantine_reason().alias("reason"))
                .where(F.col("reason").isNotNull())
                .dropDuplicates(["report_id"]))


def current_daily_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The current daily panel: one row per unit and day, later revisions replacing
    earlier versions; see ``streaming.jobs`` for the incremental form."""
    return _records(spark, tables, RECORD_FIELDS).select(*PANEL_COLUMNS)


def weekly_cases_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly new cases per province code, Friday-start weeks."""
    return weekly_by_province(_records(spark, tables, ["change_cases"]), ["cases"])


def weekly_vaccinations_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly vaccine doses per province code, Friday-start weeks."""
    return weekly_by_province(_records(spark, tables, ["change_vaccinations"]), ["vaccinations"])


def weekly_measures_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """All ten daily flows summed per province code and Friday week."""
    return weekly_by_province(_records(spark, tables, CHANGE_FIELDS), MEASURES)


def national_weekly_all_measures(spark: SparkSession, tables: str) -> DataFrame:
    """All ten daily flows summed nationally per Friday week, without padding."""
    return national_weekly(_records(spark, tables, CHANGE_FIELDS), MEASURES)


def national_weekly_cases(spark: SparkSession, tables: str, cluster_by_month: bool = False) -> DataFrame:
    """National weekly new cases with zero weeks before the first observed week.  See
    ``current_records`` for ``cluster_by_month``."""
    return padded_national_weekly(_records(spark, tables, ["change_cases"], cluster_by_month=cluster_by_month), "cases")


def national_weekly_vaccinations(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly vaccine doses with zero weeks before the first observed week."""
    return padded_national_weekly(_records(spark, tables, ["change_vaccinations"]),
                                  "vaccinations")


SHARE_LEVELS = ("total_cases", "total_tests", "total_vaccinations", "total_recoveries",
                "total_criticals")


def latest_share(records: DataFrame, names: DataFrame, measure: str) -> DataFrame:
    """Each code's records on its latest date (ties kept), the region name, and the
    record's share of the sum of ``total_<measure>`` over all those rows.

    One small aggregate per code finds its latest date and the sum of the level on
    that date (first per code and day, partially aggregated in every task, so a
    busy code never gathers its records in one task).  The grand total is summed
    over those per-code rows and travels with them into the join that picks the
    latest records, so no second pass over the records is needed for it.
    """
    level = f"total_{measure}"
    recs = with_code(records)
    per_day = recs.groupBy("code", "obs_date").agg(F.sum(level).alias("day_sum"))
    per_code = per_day.groupBy("code").agg(F.max("obs_date").alias("obs_date"),
                                           F.max_by("day_sum", "obs_date").alias("code_sum"))
    # One row per code meets in this window.
    latest_days = per_code.select("code", "obs_date",
                                  F.sum("code_sum").over(Window.partitionBy()).alias("grand_total"))
    # Broadcast, so that the records stay where they are.
    latest = recs.join(F.broadcast(latest_days), on=["code", "obs_date"], how="inner")
    # region_names is a fixed lookup of a few rows, so it is broadcast.
    lookup = F.broadcast(names.select(F.col("code"), F.col("region_name")))
    named = (latest.join(lookup, on="code", how="left")
                   .withColumn("region_name",
                               F.coalesce(F.col("region_name"), F.lit(DEFAULT_REGION_NAME))))
    return named.select("code", "region_name", "unit_id", "obs_date", *SHARE_LEVELS,
                        "grand_total", share_pct(level, "grand_total").alias("share_pct"))


def province_latest_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each province's latest levels and its percentage of the national latest
    cumulative cases."""
    return latest_share(_records(spark, tables, SHARE_LEVELS), region_names(spark, tables),
                        "cases")


def province_latest_vaccination_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each province's latest levels and its percentage of the national latest
    cumulative vaccine doses."""
    return latest_share(_records(spark, tables, SHARE_LEVELS), region_names(spark, tables),
                        "vaccinations")


# Model inputs: output name -> level in the daily record.
TRAINING_LEVELS = {"cases": "total_cases", "tests": "total_tests",
                   "vaccinations": "total_vaccinations", "recoveries": "total_recoveries",
                   "criticals": "total_criticals", "hospitalizations": "total_hospitalizations",
                   "deaths": "total_fatalities"}


def outcome_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Daily cumulative levels per unit, as doubles, for the outcome model."""
    return training_table(reports(spark, tables))


# ------------------------------------------------------------------ checks

LATE_AFTER_DAYS = 30


def late_report_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents published more than 30 days (30 x 24 hours) after the start of the
    last day they report.  Works on one narrow row per document; copies of a
    document count once."""
    docs = reports(spark, tables)
    last_date = F.array_max(F.col("data.date"))
    summary = docs.select("report_id", "unit_id", normalize_code("province").alias("code"),
                          last_date.alias("last_date"), "last_updated")
    deadline = (F.col("last_date").cast(summary.schema["last_updated"].dataType)
                + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    late = summary.where(F.col("last_updated").isNotNull() & F.col("last_date").isNotNull()
                         & (F.col("last_updated") > deadline))
    return (late.dropDuplicates(["report_id"])
                .withColumn("lag_days",
                            F.datediff(F.to_date("last_updated"), F.col("last_date"))))


def totals_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Unit days whose cumulative cases differ from the previous record's level plus
    the day's change.

    The window is partitioned by unit: the current panel holds at most one row per
    unit and day, so a partition is bounded by the calendar span.  The elements
    are shuffled by unit once, for the version resolution and the window."""
    recs = _records(spark, tables, ["change_cases", "total_cases"], cluster_by_unit=True)
    w = Window.partitionBy("unit_id").orderBy("obs_date")
    out = recs.select("unit_id", "obs_date", F.lag("total_cases").over(w).alias("prev_total"),
                      "change_cases", "total_cases")
    gap = F.col("total_cases") - F.col("prev_total") - F.col("change_cases")
    return (out.where(F.col("prev_total").isNotNull() & F.col("change_cases").isNotNull()
                      & F.col("total_cases").isNotNull() & (gap != 0))
               .withColumn("gap", gap))


def negative_case_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Current daily records with a negative new-case count (a correction)."""
    recs = _records(spark, tables, ["change_cases"])
    return (recs.where(F.col("change_cases") < 0)
                .select("unit_id", "obs_date", "code", "change_cases"))


def region_name_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Every code seen in the documents with its display name ('Common' when
    unknown or NULL) and the number of distinct documents carrying it."""
    docs = reports(spark, tables).select("report_id", normalize_code("province").alias("code"))
    counts = docs.groupBy("code").agg(F.count_distinct("report_id").alias("n_documents"))
    lookup = F.broadcast(region_names(spark, tables).select("code", "region_name"))
    return (counts.join(lookup, on="code", how="left")
                  .select("code", F.coalesce("region_name", F.lit(DEFAULT_REGION_NAME))
                          .alias("region_name"), "n_documents"))


def latest_report_date_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Per code: its latest record date and the number of units reporting that day.

    Records are first counted per (code, day), partially in every task; the
    latest day is then picked on that small table with a window per code, which
    holds at most one row per day.  The panel has one row per unit and day, so the
    row count of a (code, day) is its number of distinct units."""
    recs = with_code(_records(spark, tables, []))
    daily = recs.groupBy("code", "obs_date").agg(F.count(F.lit(1)).alias("n_units"))
    latest = F.max("obs_date").over(Window.partitionBy("code"))
    return (daily.withColumn("latest_date", latest)
                 .where(F.col("obs_date") == F.col("latest_date"))
                 .select("code", "latest_date", "n_units"))


NATIONAL_LEVELS = ("total_cases", "total_fatalities", "total_tests", "total_vaccinations")


def national_latest_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row: the sum over units of each unit's latest levels, and the unit count."""
    recs = _records(spark, tables, NATIONAL_LEVELS, cluster_by_unit=True)
    per_unit = recs.groupBy("unit_id").agg(
        F.max_by(F.struct(*NATIONAL_LEVELS), F.col("obs_date")).alias("last"))
    return per_unit.agg(*[F.sum(f"last.{c}").alias(c) for c in NATIONAL_LEVELS],
                        F.count(F.lit(1)).alias("n_units"))


def province_weekly_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each province's share of national weekly new cases (observed weeks only).

    One weekly aggregate per code, blank codes included, feeds both sides: the
    national figure is its sum over the codes of the week (a window over at most
    one row per code), and blank codes are dropped afterwards."""
    recs = _records(spark, tables, ["change_cases"])
    by_code = weekly_sum_by_key(recs, "code", "obs_date", _per_week(["cases"]))
    national = F.sum("cases_per_week").over(Window.partitionBy("week_start"))
    out = by_code.withColumn("national_cases", national).where(F.col("code").isNotNull())
    return out.select("code", "week_start", "cases_per_week", "national_cases",
                      share_pct("cases_per_week", "national_cases").alias("share_pct"))


def weekly_cases_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly new cases as they were known at the start of each month
    (``as_of``), from the month after the first publication to that after the last.

    Each version of a unit's day is current from the first month start after its
    publication to that of the next version.  The versions are summed per week and
    such span first, so only those few sums are repeated for every month they cover."""
    return cases_as_known(reports(spark, tables))


def cases_as_known(docs: DataFrame) -> DataFrame:
    """``weekly_cases_as_known`` from documents; no rows if none has a publication time."""
    known = F.add_months(F.trunc("last_updated", "month"), 1)
    order = (Window.partitionBy("unit_id", "obs_date")
             .orderBy(F.col("last_updated").asc_nulls_first(), F.col("report_id")))
    # Documents without a publication time have always been known.
    versions = report_elements(docs, ["change_cases"]).withColumn(
        "since", F.coalesce(known, F.lit("0001-01-01").cast("date")))
    spans = (versions.withColumn("until", F.coalesce(F.lead("since").over(order),
                                                     F.lit("9999-01-01").cast("date")))
             .where("since < until").groupBy(week_start("obs_date").alias("week_start"), "since", "until")
             .agg(F.sum("change_cases").alias("cases")))
    months = docs.agg(F.struct(F.min(known).alias("first"), F.max(known).alias("last"))).scalar()
    spans = spans.withColumn("months", months).where("months.first is not null")
    first = F.greatest("since", "months.first")
    last = F.least(F.add_months("until", -1), F.col("months.last"))
    as_of = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return (spans.select(F.explode(as_of).alias("as_of"), "week_start", "cases")
            .groupBy("as_of", "week_start").agg(F.sum("cases").alias("cases_per_week")))


TOP_WEEKS = 10


def top_weeks_by_national_cases(spark: SparkSession, tables: str) -> DataFrame:
    """The ten observed weeks with the most national new cases (ties: earlier week)."""
    nat = national_weekly(_records(spark, tables, ["change_cases"]), ["cases"])
    order = [F.col("cases_per_week").desc(), F.col("week_start").asc()]
    top = nat.where(F.col("cases_per_week").isNotNull()).orderBy(*order).limit(TOP_WEEKS)
    # At most ten rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "week_start", "cases_per_week")


def report_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Unit days reported by at least two distinct documents: how many versions,
    when the first and last were published, and whether the case count changed
    (NULL counts as a value of its own).

    Most unit days have one document and are left out first, so that only the others are
    held for grouping.  Versions are then reduced to one row per (unit, day, document), so
    copies of a document count once, and compared per (unit, day).  One shuffle by (unit,
    day) serves all steps."""
    elems = report_elements(reports(spark, tables), ["change_cases"]).repartition(
        "unit_id", "obs_date")
    day, document = Window.partitionBy("unit_id", "obs_date"), F.struct("report_id")
    several = (elems.withColumns({"__first": F.min(document).over(day), "__last": F.max(document).over(day)})
                    .where(~F.col("__first").eqNullSafe(F.col("__last"))))
    per_doc = several.groupBy("unit_id", "obs_date", "report_id").agg(
        F.max("last_updated").alias("last_updated"),
        F.min("change_cases").alias("lo"), F.max("change_cases").alias("hi"),
        F.max(F.col("change_cases").isNull().cast("int")).alias("has_null"),
        F.max(F.col("change_cases").isNotNull().cast("int")).alias("has_value"))
    per_day = per_doc.groupBy("unit_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("last_updated").alias("first_updated"), F.max("last_updated").alias("last_updated"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max("has_null").alias("has_null"), F.max("has_value").alias("has_value"))
    changed = (F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
               | ((F.col("has_null") == 1) & (F.col("has_value") == 1)))
    return (per_day.where(F.col("n_versions") >= 2)
                   .select("unit_id", "obs_date", "n_versions", "first_updated", "last_updated",
                           changed.alias("changed")))


def repeated_report_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Documents landed more than once, with the number of copies."""
    return (reports(spark, tables).groupBy("report_id")
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def monthly_cases_from_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly national new cases from whole Friday weeks, padding weeks included."""
    weekly = national_weekly_cases(spark, tables)
    return (weekly.groupBy(month_start("week_start").alias("month_start"))
                  .agg(F.sum("cases_per_week").alias("monthly_cases"),
                       F.count(F.lit(1)).alias("n_weeks")))


# Approximate statistics: relative standard deviation of the distinct counts and
# accuracy of the quantile sketches (relative rank error 1 / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_units_by_province_week(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of distinct reporting units per code and Friday week
    (HyperLogLog++, partially aggregated in every task)."""
    recs = with_code(_records(spark, tables, []))
    return (recs.groupBy("code", week_start("obs_date").alias("week_start"))
                .agg(F.approx_count_distinct("unit_id", DISTINCT_RSD).alias("n_units")))


def approx_weekly_case_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of unit daily new cases per week.
    Quantile sketches merge across tasks, so a busy week never gathers raw rows."""
    recs = _records(spark, tables, ["change_cases"]).where(F.col("change_cases").isNotNull())
    q = F.percentile_approx("change_cases", [0.5, 0.9], QUANTILE_ACCURACY)
    return (recs.groupBy(week_start("obs_date").alias("week_start"))
                .agg(q.alias("q"))
                .select("week_start", F.col("q")[0].alias("p50_cases"),
                        F.col("q")[1].alias("p90_cases")))
