"""Put series of different kinds on one footing: regions by population, monthly output by
week, tickers and sectors by the course of their first pandemic year, and prices around the
days on which health reports came out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.functions import normalize_code
from indicata.models import persist_sized
from indicata.operators import join_on_week
from indicata.plans import health, prices, reports, trends
from indicata.sources import read_table

POPULATION_YEARS = (2020, 2021, 2022)
RATED = ("cases", "fatalities", "hospitalizations", "vaccinations")
RATE_PEOPLE = 100_000


def region_rates_per_capita(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly cases, deaths, hospital admissions and vaccine doses per 100,000 people of each
    region, with its rank by cases in that week."""
    return rates_per_capita(health.weekly_measures_by_province(spark, tables), read_table(spark, tables, "census_areas"))


def rates_per_capita(weekly: DataFrame, areas: DataFrame) -> DataFrame:
    """Weekly sums per code over the people of its ``areas`` (code, pop_<year>) in the year
    in which the week starts.  Codes without people and other years give no rows."""
    people = (areas.withColumn("code", normalize_code("code")).groupBy("code").agg(
        F.array(*(F.struct(F.lit(y).alias("year"), F.sum(f"pop_{y}").alias("population")) for y in POPULATION_YEARS)).alias("years"))
        .select("code", F.explode("years").alias("y")).select("code", "y.*").where("population > 0"))
    rates = (weekly.withColumn("year", F.year("week_start")).join(people, ["code", "year"])
             .select("code", "week_start", "population",
                     *((F.col(f"{m}_per_week") * float(RATE_PEOPLE) / F.col("population")).alias(f"{m}_per_100k") for m in RATED)))
    order = Window.partitionBy("week_start").orderBy(F.col("cases_per_100k").desc_nulls_last())
    return rates.withColumn("cases_rank", F.when(F.col("cases_per_100k").isNotNull(), F.rank().over(order)).cast("int"))


def smoothest_weeks(month: np.ndarray, output: np.ndarray) -> np.ndarray:
    """The weekly values with the least squared changes whose sums over months are ``output``.
    ``month`` gives each week's month by number, -1 for a month without output.

    Where changes are least, the series bends by one amount in all weeks of a month, so it is
    a level plus a bend for each month; the bends add up to nothing."""
    weeks, sums = np.arange(len(month)), (month == np.arange(len(output))[:, None]).astype(float)
    bends = -0.5 * np.abs(weeks[:, None] - weeks) @ sums.T
    size = sums.sum(axis=1)
    system = np.block([[sums @ bends, size[:, None]], [size, np.zeros(1)]])
    *bend, level = np.linalg.solve(system, [*output, 0.0])
    return bends @ np.array(bend) + level


def spread_over_weeks(monthly: DataFrame) -> DataFrame:
    """``monthly`` (label, month_start, output) -> (label, week_start, weekly_output), the
    smoothest weekly series whose weeks add up to each month's output.

    Weeks start on Friday and belong to the month in which they start.  Months without
    output in between are bridged.  A label has one row a month, so a series is bounded by
    the calendar."""

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        months = np.array(rows.month_start, "datetime64[M]")
        order = np.argsort(months)
        months, output = months[order], rows.output.to_numpy(float)[order]
        first = np.busday_offset(months[0].astype("datetime64[D]"), 0, roll="forward", weekmask="Fri")
        fridays = np.arange(first, (months[-1] + 1).astype("datetime64[D]"), 7)
        place = np.searchsorted(months, fridays.astype("datetime64[M]"))
        place[months[place] != fridays.astype("datetime64[M]")] = -1
        return pd.DataFrame({"label": rows.label.iloc[0], "week_start": fridays.astype(object),
                             "weekly_output": smoothest_weeks(place, output)})

    return monthly.groupBy("label").applyInPandas(spread, "label string, week_start date, weekly_output double")


def weekly_output_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Every sector's output, spread over the weeks of each month, beside national weekly
    cases; the total line is included, lines with one label are pooled."""
    cells = reports.sector_report_cells(spark, tables)
    monthly = cells.groupBy("label", "month_start").agg(F.avg("value").alias("output")).where("output is not null")
    national = health.national_weekly_cases(spark, tables, cluster_by_month=True).select("week_start", "cases_per_week")
    return join_on_week(spread_over_weeks(monthly), national).select("label", "week_start", "weekly_output", "cases_per_week")


COURSE_YEAR = 2020
GROUPS = 4
SEEDS = 20
# Centres at rest.  Sums of doubles depend on their order in the last digits, so centres that
# no course leaves still move by those.
REST = 1e-9


def reaction_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Tickers and sectors in four groups by the course of their first pandemic year against
    the year before, from the hardest hit to those that gained."""
    series = trends.monthly_series_with_baseline(spark, tables).where("baseline > 0")
    months = F.array_sort(F.filter("months", lambda m: F.year(m.month) == COURSE_YEAR), lambda a, b: F.datediff(a.month, b.month))
    courses = (series.withColumn("months", months).where(F.size("months") == 12)
               .select("kind", "name", F.transform("months", lambda m: m.value / F.col("baseline")).alias("course")))
    return grouped_courses(courses)


def grouped_courses(courses: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``courses`` (kind, name, course) -> (kind, name, level_2020, group_no).

    Groups are those of k-means, run until no course changes its group.  They are numbered
    by their mean level, lowest first; none is empty, and equal courses share one."""
    level = F.aggregate("course", F.lit(0.0), lambda total, x: total + x) / F.size("course")
    rows = courses.withColumns({"features": array_to_vector("course"), "level_2020": level})
    # Different courses with their weights: k of them always are k different first centres.
    # Each step of k-means is a small job over them, so they are few, full partitions.
    distinct = persist_sized(rows.groupBy("course").agg(F.first("features").alias("features"), F.count("*").alias("weight")))
    few = [r.course for r in distinct.select("course").limit(groups + 1).collect()]
    if len(few) <= groups:
        few.sort(key=lambda course: (sum(course), course))
        number = F.array_position(F.array(*(F.array(*map(F.lit, c)) for c in few)), F.col("course")) if few else F.lit(1)
        return rows.select("kind", "name", "level_2020", number.cast("int").alias("group_no"))
    ordered = distinct.sortWithinPartitions("course")  # so a seed always picks the same first centres
    for seed in range(SEEDS):  # a start from which a group runs empty is given up
        model = KMeans(k=groups, initMode="random", weightCol="weight", seed=seed, tol=REST, maxIter=1000).fit(ordered)
        if all(model.summary.clusterSizes):
            break
    means = [center.mean() for center in model.clusterCenters()]
    order = sorted(range(groups), key=means.__getitem__)
    group = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")).cast("int")
    return model.transform(rows).select("kind", "name", "level_2020", group.alias("group_no"))


def closes_around_publications(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's last close before and first close after every day on which health
    reports came out, beside the cases reported that day."""
    return closes_around(prices.bars(spark, tables), publications(health.reports(spark, tables)))


def publications(docs: DataFrame) -> DataFrame:
    """Per day of publication: the documents published, copies once, and the new cases of all
    their records (NULL when none has any)."""
    changes = F.filter(F.col("data.change_cases"), lambda c: c.isNotNull())
    cases = F.when(F.size(changes) > 0, F.aggregate(changes, F.lit(0).cast("bigint"), lambda total, c: total + c))
    return (docs.where(F.col("last_updated").isNotNull())
            .select("report_id", F.to_date("last_updated").alias("published_on"), cases.alias("cases")).dropDuplicates(["report_id"])
            .groupBy("published_on").agg(F.count(F.lit(1)).alias("n_reports"), F.sum("cases").alias("reported_cases")))


def closes_around(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Every ticker with a close before and after each of ``days`` (published_on, ...).

    A close is the last one before each day up to that of the next close, so it is joined to
    those days by equality.  Days are bounded by the calendar, and so are a ticker's closes."""
    order = Window.partitionBy("ticker").orderBy("obs_date")
    close = F.struct(F.col("obs_date").alias("date"), "close")
    known = bars.where(F.col("close").isNotNull()).select(
        "ticker", close.alias("before"), F.lead(close).over(order).alias("next"), F.lead(close, 2).over(order).alias("second"))
    covered = known.where("next is not null").withColumn(
        "published_on", F.explode(F.sequence(F.date_add("before.date", 1), F.col("next.date"))))
    after = F.when(F.col("published_on") < F.col("next.date"), F.col("next")).otherwise(F.col("second"))
    return (covered.withColumn("after", after).where("after is not null").join(F.broadcast(days), "published_on")
            .select("published_on", "ticker", "n_reports", "reported_cases",
                    F.col("before.date").alias("before_date"), F.col("before.close").alias("close_before"),
                    F.col("after.date").alias("after_date"), F.col("after.close").alias("close_after"),
                    (F.try_divide(F.col("after.close") - F.col("before.close"), F.col("before.close")) * 100).alias("change_pct")))
