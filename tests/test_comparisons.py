"""Jobs whose results no SQL states: phases, weekly output and groups."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicata.plans import comparisons
from indicata.plans.anomalies import level_phases, phase_starts


def every_cut(values):
    """The best cut by trying all."""
    n = len(values)
    spread = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))
    best = []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            starts = (0, *cuts)
            parts = [values[a:b] for a, b in zip(starts, (*cuts, n))]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * math.log(n) * spread * len(parts)
            best.append((round(cost, 7), len(parts), starts))
    return list(min(best)[2])


def test_phases_equal_a_search_over_all_cuts():
    draw = random.Random(2)
    for _ in range(300):
        values = [draw.choice([0, 0, 5, 40]) + draw.randrange(-2, draw.choice([0, 1, 9])) for _ in range(draw.randrange(1, 10))]
        assert phase_starts(values) == every_cut(values), values


def test_phases_pass_over_missing_weeks(spark):
    week = lambda n: dt.date(2021, 1, 1) + dt.timedelta(7 * n)
    rows = [("A", week(n), v) for n, v in enumerate([1, 2, 1, None, 2, 90, 91, 90, 92])] + [("B", week(3), 7), ("C", week(3), None)]
    found = level_phases(spark.createDataFrame(rows, "code string, week_start date, cases_per_week long")).collect()
    assert sorted(map(tuple, found)) == [("A", week(0), week(4), 4, 1.5), ("A", week(5), week(8), 4, 90.75), ("B", week(3), week(3), 1, 7.0)]


def test_weeks_add_up_to_each_month_and_change_least(spark, odd):
    months = [(label, dt.date(2020, m, 1), scale * float(v)) for label, scale in (("x", 1), ("y", -3)) for m, v in ((2, 100), (3, 160), (6, 20), (7, 300))]
    spread = comparisons.spread_over_weeks(spark.createDataFrame(months, "label string, month_start date, output double")).toPandas()
    for label, month, output in months:
        mine = spread[(spread.label == label) & np.array([d.strftime('%Y%m') == month.strftime('%Y%m') for d in spread.week_start])]
        assert mine.weekly_output.sum() == pytest.approx(output)
    x, y = (spread[spread.label == label].sort_values("week_start").weekly_output.to_numpy() for label in "xy")
    assert len(x) == 26 and y == pytest.approx(-3 * x)
    # No shift of output within a month makes the series smoother.
    for a in range(3):
        for step in (-0.01, 0.01):
            moved = x.copy()
            moved[a], moved[a + 1] = moved[a] + step, moved[a + 1] - step
            assert (np.diff(moved) ** 2).sum() > (np.diff(x) ** 2).sum()
    joined = comparisons.weekly_output_vs_cases(spark, odd)
    assert joined.groupBy("label", "week_start").count().where("count > 1").isEmpty() and not joined.isEmpty()


def test_no_course_is_nearer_to_another_group(spark, tiny):
    draw = random.Random(6)
    rows = [("ticker", str(i), [draw.choice([0.2, 0.9, 1.4, 3.0]) + draw.random() / 3 for _ in range(12)]) for i in range(60)]
    rows += [("sector", str(i), rows[0][2]) for i in range(5)]
    found = comparisons.grouped_courses(spark.createDataFrame(rows, "kind string, name string, course array<double>")).collect()
    group, course = {r[:2]: r.group_no for r in found}, {r[:2]: np.array(r[2]) for r in rows}
    centers = [np.mean([course[k] for k in group if group[k] == g], axis=0) for g in (1, 2, 3, 4)]
    assert [c.mean() for c in centers] == sorted(c.mean() for c in centers)
    for key, own in group.items():
        far = [np.linalg.norm(course[key] - c) for c in centers]
        assert far[own - 1] <= min(far) + 1e-6
    few = spark.createDataFrame(rows[:1] + rows[-5:] + rows[1:2], "kind string, name string, course array<double>")
    assert {r.group_no for r in comparisons.grouped_courses(few).collect()} == {1, 2}
    assert comparisons.grouped_courses(few.limit(0)).isEmpty()
    assert set(comparisons.reaction_groups(spark, tiny).toPandas().group_no) == {1, 2, 3, 4}


def test_groups_are_found_in_few_partitions(spark, monkeypatch):
    parts, fit = [], comparisons.KMeans.fit
    monkeypatch.setattr(comparisons.KMeans, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    courses = spark.range(300).select(F.lit("ticker").alias("kind"), F.col("id").cast("string").alias("name"),
                                      F.array(F.col("id") % 17 / 4, F.col("id") / 90).alias("course"))
    assert comparisons.grouped_courses(courses).count() == 300
    assert set(parts) == {1}
