"""Find days and weeks that stand out: probable reporting errors, and turns in the level of
cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.plans import health

#: Days of the same weekday that a record is compared with, before and after it.
COMPARED_DAYS = (7, 14, 21)
#: Days before and after a record from which its unit's usual deviation is taken.
SPREAD_DAYS = 28
LEAST_DEVIATION = 1.0
UNUSUAL_TIMES = 6


def unusual_daily_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Daily records whose new cases stand out from their unit's weekly pattern."""
    records = health.current_records(health.reports(spark, tables), ["change_cases"], cluster_by_unit=True)
    return unusual_records(records)


def unusual_records(records: DataFrame) -> DataFrame:
    """``records`` (unit_id, obs_date, code, change_cases) that deviate from what is expected
    by more than ``UNUSUAL_TIMES`` their unit's usual deviation.

    Expected is the median of the same weekday up to three weeks before and after; usual is
    the median deviation over eight weeks, and at least 1.  A unit has one record a day, so
    its windows are bounded by the calendar."""
    day = Window.partitionBy("unit_id").orderBy("day")
    known = records.where(F.col("change_cases").isNotNull()).withColumn("day", F.unix_date("obs_date"))
    near = F.array(*(F.max("change_cases").over(day.rangeBetween(n, n)) for d in COMPARED_DAYS for n in (-d, d)))
    judged = known.withColumn("near", F.array_sort(F.array_compact(near))).where(F.size("near") > 0)
    middle = lambda values: (F.get(values, F.floor((F.size(values) - 1) / 2)) + F.get(values, F.floor(F.size(values) / 2))) / 2
    judged = judged.withColumn("expected", middle(F.col("near")))
    judged = judged.withColumn("deviation", F.abs(F.col("change_cases") - F.col("expected")))
    around = F.array_sort(F.collect_list("deviation").over(day.rangeBetween(-SPREAD_DAYS, SPREAD_DAYS)))
    return (judged.withColumn("around", around)
            .withColumn("usual_deviation", F.greatest(middle(F.col("around")), F.lit(LEAST_DEVIATION)))
            .where(F.col("deviation") > UNUSUAL_TIMES * F.col("usual_deviation"))
            .select("unit_id", "obs_date", "code", "change_cases", "expected", "usual_deviation"))


def phase_starts(values: list[int]) -> list[int]:
    """Where the phases of a series begin, so that squared deviations from each phase's mean
    plus a penalty for each phase are least.

    The best cut of what follows each place is found from the end backwards.  Of equally
    good cuts the one with fewer phases is taken, then the one whose first different phase
    begins earlier."""
    n = len(values)
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    penalty = math.log(n) * steps / max(n - 1, 1)
    tolerance = 1e-12 * (squares[-1] + penalty * n)
    # Whole numbers of any size, so that equal phases cost exactly the same.
    cost = [0.0] * (n + 1)
    phases, next_start = [0] * (n + 1), [n] * (n + 1)
    for i in reversed(range(n)):
        ways = []
        for j in range(i + 1, n + 1):
            total = sums[j] - sums[i]
            ways.append((((j - i) * (squares[j] - squares[i]) - total * total) / (j - i) + penalty + cost[j], 1 + phases[j], j))
        least = min(ways)[0]
        cost[i] = least
        phases[i], next_start[i] = min((count, j) for way, count, j in ways if way <= least + tolerance)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = next_start[at]
    return starts


def case_level_phases(spark: SparkSession, tables: str) -> DataFrame:
    """Per province code, the phases in which its weekly cases kept one level, and that level."""
    return level_phases(health.weekly_cases_by_province(spark, tables))


def level_phases(weekly: DataFrame) -> DataFrame:
    """Phases of the non-null ``cases_per_week`` of each code, in week order.  A code has one
    row a week, so a series is bounded by the calendar."""

    def phases(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start", ignore_index=True)
        starts = phase_starts([int(v) for v in rows.cases_per_week])
        ends = np.array([*starts[1:], len(rows)])
        return pd.DataFrame({
            "code": rows.code.iloc[0], "phase_start": rows.week_start[starts].to_numpy(),
            "phase_end": rows.week_start[ends - 1].to_numpy(), "n_weeks": ends - starts,
            "mean_cases": [rows.cases_per_week[a:b].mean() for a, b in zip(starts, ends)]})

    return (weekly.where(F.col("cases_per_week").isNotNull()).groupBy("code")
            .applyInPandas(phases, "code string, phase_start date, phase_end date, n_weeks bigint, mean_cases double"))
