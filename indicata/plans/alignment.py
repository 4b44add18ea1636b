"""Alignment jobs: health series beside market prices (weekly) and beside the
economic reports (monthly).

All joins are inner: a period present on one side only is dropped.  The national
weekly series is padded with zero weeks back to 2016, so early months survive the
monthly joins.  A week counts wholly in the month in which it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions import month_start
from indicata.operators import join_on_week, join_on_year_month, monthly_from_weekly
from indicata.plans import health, prices, reports


def _macro(spark: SparkSession, tables: str) -> DataFrame:
    # Month-sized: one row per month of the rate report, which does not grow.
    return reports.sector_output_vs_jobless_rate(spark, tables).drop("month_label")


def weekly_vs_close(national: DataFrame, weekly_close: DataFrame, measure: str) -> DataFrame:
    """A national weekly series (padding included) beside each ticker's weekly mean
    close.  The national series has one row per week and is broadcast, so the
    per-ticker side joins in place."""
    col = f"{measure}_per_week"
    joined = join_on_week(weekly_close, national.select("week_start", col))
    return joined.select("week_start", "ticker", col, "avg_close")


def weekly_cases_vs_close(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly new cases beside each ticker's weekly mean close."""
    return weekly_vs_close(health.national_weekly_cases(spark, tables),
                           prices.weekly_mean_close(spark, tables), "cases")


def weekly_vaccinations_vs_close(spark: SparkSession, tables: str) -> DataFrame:
    """National weekly vaccine doses beside each ticker's weekly mean close."""
    return weekly_vs_close(health.national_weekly_vaccinations(spark, tables),
                           prices.weekly_mean_close(spark, tables), "vaccinations")


def weekly_cases_vs_close_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Each province's weekly new cases beside each ticker's weekly mean close.

    Both sides grow with the data, so Spark picks the strategy from their measured
    sizes (adaptive execution turns the join into a broadcast when one side is
    small).  Every (province, ticker) pair of a week is part of the answer."""
    prov = health.weekly_cases_by_province(spark, tables)
    close = prices.weekly_mean_close(spark, tables).select("ticker", "week_start", "avg_close")
    return (prov.join(close, on="week_start", how="inner")
                .select("code", "week_start", "ticker", "cases_per_week", "avg_close"))


def monthly_vs_macro(weekly: DataFrame, macro: DataFrame, measure: str) -> DataFrame:
    out = f"monthly_{measure}"
    monthly = monthly_from_weekly(weekly, {out: f"{measure}_per_week"})
    return (monthly.join(F.broadcast(macro), on="month_start", how="inner")
                   .select("month_start", "total_output", "jobless_rate", out))


def monthly_cases_vs_macro(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly national new cases (whole weeks, padding included) beside total
    output and the national jobless rate."""
    return monthly_vs_macro(health.national_weekly_cases(spark, tables), _macro(spark, tables),
                            "cases")


def monthly_vaccinations_vs_macro(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly national vaccine doses beside total output and the jobless rate."""
    return monthly_vs_macro(health.national_weekly_vaccinations(spark, tables),
                            _macro(spark, tables), "vaccinations")


def monthly_close_vs_macro(spark: SparkSession, tables: str) -> DataFrame:
    """Each ticker's monthly mean close beside total output and the jobless rate."""
    bars = prices.bars(spark, tables)
    monthly = bars.groupBy("ticker", month_start("obs_date").alias("month_start")).agg(
        F.avg("close").alias("avg_close"))
    joined = join_on_year_month(monthly, _macro(spark, tables), "month_start",
                                broadcast_monthly=True)
    return joined.select("ticker", "month_start", "avg_close", "total_output", "jobless_rate")


def province_monthly_cases_vs_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Each region's monthly new cases beside its own regional jobless rate."""
    prov = health.weekly_cases_by_province(spark, tables)
    monthly = monthly_from_weekly(prov, {"monthly_cases": "cases_per_week"}, keys=["code"])
    rates = (reports.jobless_rate_table(spark, tables)
             .where(F.col("region") != reports.NATIONAL)
             .withColumnRenamed("region", "code"))
    return (monthly.join(F.broadcast(rates), on=["code", "month_start"], how="inner")
                   .select("code", "month_start", "monthly_cases", "rate"))
