"""Estimate what the latest weekly figures will come to.

Weeks grow for months after they end, as late and revised reports come in.  How much
earlier weeks grew from one month to the next tells what recent ones still lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.plans import health


def nowcast_weekly_cases(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly cases as known at the start of each month, what they were estimated
    to come to by what was known then, and what they have come to by now.

    Documents without a publication time are left out, since nobody can say when they were
    known."""
    docs = health.reports(spark, tables).where(F.col("last_updated").isNotNull())
    return estimated_figures(health.cases_as_known(docs))


def estimated_figures(known: DataFrame) -> DataFrame:
    """``known`` (as_of, week_start, cases_per_week) -> the estimates, by development factors.

    A figure's age is the number of months since its week ended.  The factor of an age is
    the growth from it to the next one, over all weeks seen at both by then; an estimate is
    the figure times the factors of its own age and all later ones.  The table has a row per
    month and week, so its size is bounded by the calendar, and all of it may meet in the
    window that finds the last month."""
    last = Window.partitionBy("week_start").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_week = Window.partitionBy("week_start").orderBy("as_of")
    dated = known.withColumn("latest", F.max("as_of").over(Window.partitionBy()))
    figures = dated.where(F.col("cases_per_week").isNotNull()).withColumns({
        "age": F.months_between("as_of", F.trunc(F.date_add("week_start", 6), "month")).cast("int"),
        "next_as_of": F.lead("as_of").over(by_week), "next_cases": F.lead("cases_per_week").over(by_week),
        "final_cases": F.last(F.when(F.col("as_of") == F.col("latest"), F.col("cases_per_week"))).over(last)})

    growth = (figures.where(F.col("next_as_of") == F.add_months("as_of", 1))
              .groupBy("age", F.col("next_as_of").alias("seen"))
              .agg(F.sum("cases_per_week").alias("before"), F.sum("next_cases").alias("after")))
    months = figures.select("as_of").distinct()
    factors = (months.join(F.broadcast(growth), F.col("seen") <= F.col("as_of")).groupBy("as_of", "age")
               .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
               .select("as_of", F.col("age").alias("at_age"),
                       F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("factor")))
    #: What a figure of each age is to be multiplied by, as seen at each month.
    still = (figures.select("as_of", "age").distinct().join(factors, "as_of").where("at_age >= age")
             .groupBy("as_of", "age").agg(F.product("factor").alias("growth")))
    return (figures.join(still, ["as_of", "age"], "left")
            .select("as_of", "week_start", F.col("cases_per_week").alias("known_cases"),
                    (F.col("cases_per_week") * F.coalesce("growth", F.lit(1.0))).alias("estimated_cases"), "final_cases"))
