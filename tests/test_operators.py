import datetime as dt
import math

from pyspark.sql import functions as F

from indicata.operators import (
    drop_incomplete, drop_report_noise, explode_map_series,
    explode_records, extract_metadata,
     keep_latest, keep_valid_payloads,
    monthly_from_weekly,
    split_total_rows, total_across_keys, unpivot_periods,
    weekly_avg_by_key, weekly_sum_by_key, with_columns_once,
)

D = dt.date


def test_weekly_sum_skips_nulls_and_keeps_all_null_weeks(spark):
    df = spark.createDataFrame(
        [("a", D(2024, 3, 1), 5), ("a", D(2024, 3, 2), None), ("a", D(2024, 3, 7), -2),
         ("a", D(2024, 3, 8), None)], "k string, d date, x bigint")
    got = sorted(weekly_sum_by_key(df, "k", "d", {"s": "x"}).collect())
    assert [(r.week_start, r.s) for r in got] == [(D(2024, 3, 1), 3), (D(2024, 3, 8), None)]


def test_total_across_keys(spark):
    df = spark.createDataFrame([("a", D(2024, 3, 1), 1), ("b", D(2024, 3, 1), 2)],
                               "k string, week_start date, s bigint")
    assert total_across_keys(df, ["s"]).collect()[0].s == 3


def test_weekly_avg_friday_and_next_monday_share_a_week(spark):
    df = spark.createDataFrame([("t", D(2024, 3, 1), 10.0), ("t", D(2024, 3, 4), 14.0),
                                ("t", D(2024, 3, 5), None)], "k string, d date, c double")
    rows = weekly_avg_by_key(df, "k", "d", "c").collect()
    assert len(rows) == 1 and rows[0].avg_close == 12.0 and rows[0].n_bars == 3


def test_monthly_from_weekly_counts_whole_week_in_start_month(spark):
    daily = spark.createDataFrame([(D(2024, 4, 2), 4)], "d date, x bigint")
    weekly = weekly_sum_by_key(daily, [], "d", {"x_per_week": "x"})
    assert weekly.first().week_start == D(2024, 3, 29)
    m = monthly_from_weekly(weekly, {"monthly": "x_per_week"}).first()
    assert (m.month_start, m.monthly) == (D(2024, 3, 1), 4)


def test_explode_records_drops_null_and_empty_arrays(spark):
    df = spark.createDataFrame(
        [(1, [(D(2024, 3, 1), 5, 7)]), (2, []), (3, None)],
        "id int, data array<struct<date: date, a: bigint, b: bigint>>")
    rows = explode_records(df, "data", ["date", "a"], keep=["id"]).collect()
    assert [(r.id, r.date, r.a) for r in rows] == [(1, D(2024, 3, 1), 5)]
    assert explode_records(df, "data", keep=["id"]).columns == ["id", "date", "a", "b"]


def test_extract_metadata_and_map_series(spark):
    df = spark.createDataFrame(
        [({"2. Symbol": "X", "6. Extra": "y"}, {"2024-03-01": "1", "2024-03-04": "2"})],
        "meta map<string,string>, series map<string,string>")
    out = extract_metadata(df, "meta", {"symbol": "2. Symbol", "zone": "5. Time Zone"})
    r = out.first()
    assert (r.symbol, r.zone) == ("X", None)
    assert explode_map_series(out, "series", keep=["symbol"]).count() == 2


def test_unpivot_keeps_null_cells(spark):
    df = spark.createDataFrame([("s", 1, None)], "label string, m1 bigint, m2 bigint")
    assert unpivot_periods(df, ["label"], ["m1", "m2"]).count() == 2


def test_drop_incomplete_keeps_nan(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (None, 1.0), (2.0, 3.0)], "a double, b double")
    rows = drop_incomplete(df, ["a", "b"]).collect()
    assert len(rows) == 2 and math.isnan(rows[0].b)


def test_report_noise_and_total_split(spark):
    df = spark.createDataFrame([("Sector", "January 2016"), ("", "1"), ("A", ""), ("A", "5"),
                                ("T", "9")], "label string, v string")
    clean = drop_report_noise(df, "label", ["Sector"], ["v"])
    total, rest = split_total_rows(clean, "label", "T")
    assert [r.v for r in total.collect()] == ["9"] and [r.v for r in rest.collect()] == ["5"]


def test_keep_valid_payloads(spark):
    # Made-up response bodies for the test.
    df = spark.createDataFrame([('{"a": 1, "b": {}}',), ('{"a": 1}',), ("<html>",), (None,)], "body string")
    assert keep_valid_payloads(df, "body", ["a", "b"]).count() == 1


def test_keep_latest_prefers_latest_then_largest_id(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), None, 9), (1, D(2024, 1, 1), dt.datetime(2024, 1, 2), 3),
         (1, D(2024, 1, 1), dt.datetime(2024, 1, 2), 4), (2, D(2024, 1, 1), None, 1),
         (2, D(2024, 1, 1), None, 2)], "u int, d date, t timestamp, id int")
    out = keep_latest(df, ["u", "d"], [F.col("t").desc_nulls_last(), F.col("id").desc()])
    assert sorted((r.u, r.id) for r in out.collect()) == [(1, 4), (2, 2)]


def test_with_columns_once_can_be_filtered(spark):
    df = spark.createDataFrame([("1",), ("x",)], "s string")
    out = with_columns_once(df, {"n": F.col("s").try_cast("int")}).where("n is not null")
    assert [r.n for r in out.collect()] == [1]
