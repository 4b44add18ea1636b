"""Plan checks: the data jobs stay in the JVM, and scans read only what they use."""

import importlib

import pytest
from pyspark.sql import functions as F

from indicata.plans import comparisons, health, nowcast

MODULES = ("health", "prices", "reports", "alignment", "trends")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _jobs():
    out = []
    for m in MODULES:
        ref = importlib.import_module(f"indicata.plans.{m}_sql")
        plan = importlib.import_module(f"indicata.plans.{m}")
        out += [(f"{m}.{n.lower()}", getattr(plan, n.lower())) for n in dir(ref)
                if n.isupper() and not n.startswith("_") and hasattr(plan, n.lower())]
    return out


@pytest.mark.parametrize("name,job", _jobs(), ids=[j[0] for j in _jobs()])
def test_no_python_evaluation(spark, tiny, name, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_weekly_scan_reads_only_used_record_fields(spark, tiny):
    from indicata.plans import health

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = health.weekly_cases_by_province(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "change_cases" in schema and "total_cases" not in schema and "change_tests" not in schema


def test_bodies_are_parsed_once(spark, tiny):
    from indicata.plans import prices

    plan = prices.land_daily_bars(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(Meta Data") == 1
    # Any other parsing is for series that this one couldn't read.
    assert plan.count("from_json") - 1 == 2 * plan.count("THEN transform_values(from_json(")


def test_one_unreadable_day_costs_no_other(spark):
    import datetime as dt

    from indicata.plans import prices

    # Made-up responses.
    meta = '"Meta Data": {"2. Symbol": "AB.TRT"}'
    day = '{"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "7"}'
    bodies = [f'{{{meta}, "Time Series (Daily)": {{"2021-01-04": {day}, "2021-01-05": "n/a"}}}}',
              f'{{{meta}}}', "<html>", f'{{{meta}, "Time Series (Daily)": "n/a"}}']
    rows = [(i, "AB", dt.datetime(2021, 2, 1), 200, body) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, symbol string, fetched_at timestamp, http_status int, body string")
    bars = {r.obs_date.day: (r.ticker, r.close, r.volume) for r in prices.daily_bars(responses).collect()}
    assert bars == {4: ("AB", 1.5, 7), 5: ("AB", None, None)}
    bad = {r.response_id: r.reason for r in prices.quarantined_responses(responses).collect()}
    assert bad == {1: "missing_keys", 2: "not_json"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_shuffled_before_they_are_sorted(spark, tiny):
    plan = _plan(health.current_daily_panel(spark, tiny))
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_revisions_group_only_days_with_several_documents(spark, tmp_path):
    # Made-up documents: one day in two documents, one in copies of a single document.
    docs = [(1, 1, "2021-01-01", 5), (2, 1, "2021-01-01", 6), (3, 1, "2021-01-02", 7), (3, 1, "2021-01-02", 7)]
    element = F.struct(F.to_date("day").alias("date"), *(F.col("cases").alias(f) for f in health.RECORD_FIELDS))
    spark.createDataFrame(docs, "report_id long, unit_id long, day string, cases long").select(
        "report_id", "unit_id", F.lit("A").alias("province"), F.lit(None).cast("timestamp_ntz").alias("last_updated"),
        F.array(element).alias("data")).write.parquet(str(tmp_path / "health_reports.parquet"))
    found = health.report_revisions(spark, str(tmp_path))
    plan = _plan(found)
    assert "Window" in plan[plan.rindex("HashAggregate"):]
    assert [(str(r.obs_date), r.n_versions, r.changed) for r in found.collect()] == [("2021-01-01", 2, True)]


def test_latest_share_leaves_the_records_where_they_are(spark, tiny):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = health.province_latest_share(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_estimates_go_through_the_records_once(spark, tiny):
    plan = nowcast.nowcast_weekly_cases(spark, tiny)._jdf.queryExecution().optimizedPlan()
    assert "change_cases" in plan.toString()
    assert "Generate" not in plan.subqueriesAll().mkString("\n")


def test_final_figures_are_those_of_the_last_month(spark):
    """The last month counts even where its only figure is missing."""
    known = [("2021-02-01", "2021-01-01", 5), ("2021-03-01", "2021-01-01", 8), ("2021-03-01", "2021-02-05", None)]
    final = lambda rows: sorted((r.as_of.month, r.final_cases) for r in nowcast.estimated_figures(
        spark.createDataFrame(rows, "as_of string, week_start string, cases_per_week long")
        .selectExpr("date(as_of) as as_of", "date(week_start) as week_start", "cases_per_week")).collect())
    assert final(known) == [(2, 8), (3, 8)]
    assert final([*known, ("2021-04-01", "2021-02-05", None)]) == [(2, None), (3, None)]
    assert final([]) == []


def test_output_beside_cases_shuffles_months_together(spark, tiny):
    plan = _plan(comparisons.weekly_output_vs_cases(spark, tiny))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(unit_id" in line]
    assert len(exchanges) == 1 and "month#" in exchanges[0]


def test_months_together_give_the_same_records(spark):
    """Made-up documents: revisions, copies, days of two months, and missing units, times and cases."""
    docs = [(1, 1, "2021-01-31 10:00:00", 5), (2, 1, "2021-02-01 10:00:00", None), (2, 1, "2021-02-01 10:00:00", None),
            (3, None, None, 7), (4, None, "2021-02-01 10:00:00", 8), (5, 2, None, 9), (6, 2, None, 10)]
    docs = spark.createDataFrame(docs, "report_id long, unit_id long, at string, cases long").selectExpr(
        "report_id", "unit_id", "'A' AS province", "CAST(at AS timestamp_ntz) AS last_updated",
        "transform(array('2021-01-31', '2021-02-01', NULL), d -> named_struct('date', date(d), 'change_cases', cases)) AS data")
    plain, together = (health.current_records(docs, ["change_cases"], cluster_by_month=x) for x in (False, True))
    assert plain.columns == together.columns and together.count() == 6
    assert sorted(map(str, plain.collect())) == sorted(map(str, together.collect()))
