import datetime as dt

from pyspark.sql import functions as F

from indicata.functions import (
    code_to_name, csv_fields, iso_weekday, month_label, normalize_code, parse_grouped_int,
    parse_iso_date, parse_month_label, share_pct, strip_suffix, week_start,
)

D = dt.date


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_week_start_is_friday_on_or_before(spark):
    df = one_col(spark, [D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 7), None], "date")
    got = [r[0] for r in df.select(week_start("v")).collect()]
    assert got == [D(2024, 2, 23), D(2024, 3, 1), D(2024, 3, 1), None]


def test_week_start_idempotent_and_within_six_days(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(D(2019, 12, 1)), F.col("id").cast("int")).alias("d"))
    bad = days.where((week_start(week_start("d")) != week_start("d"))
                     | (F.datediff("d", week_start("d")) > 6) | (F.datediff("d", week_start("d")) < 0)
                     | (iso_weekday(week_start("d")) != 5))
    assert bad.count() == 0


def test_iso_weekday(spark):
    df = one_col(spark, [D(2024, 3, 1), D(2024, 3, 3), D(2024, 3, 4)], "date")
    assert [r[0] for r in df.select(iso_weekday("v")).collect()] == [5, 7, 1]


def test_normalize_code(spark):
    df = one_col(spark, [" lm ", "Lm", "", "   ", None, "zz9"], "string")
    assert [r[0] for r in df.select(normalize_code("v")).collect()] == ["LM", "LM", None, None, None, "ZZ9"]


def test_code_to_name_defaults(spark):
    df = one_col(spark, ["AV", "QQ", None], "string")
    got = [r[0] for r in df.select(code_to_name("v", {"AV": "Avonmere"})).collect()]
    assert got == ["Avonmere", "Common", "Common"]


def test_strip_suffix_only_one_trailing(spark):
    df = one_col(spark, ["XYZ.TRT", "XYZ.TRT.A", "XYZATRT", "XYZ.TRT.TRT", None], "string")
    got = [r[0] for r in df.select(strip_suffix("v", ".TRT")).collect()]
    assert got == ["XYZ", "XYZ.TRT.A", "XYZATRT", "XYZ.TRT", None]


def test_parse_grouped_int(spark):
    df = one_col(spark, ["1,234", "..", "3,000,000,000", "x", "", "12.5", None], "string")
    got = [r[0] for r in df.select(parse_grouped_int("v")).collect()]
    assert got == [1234, None, 3000000000, None, None, None, None]


def test_month_labels(spark):
    df = one_col(spark, ["Mar24", "Mar95", "junk"], "string")
    got = [r[0] for r in df.select(parse_month_label("v")).collect()]
    assert got == [D(2024, 3, 1), D(2095, 3, 1), None]
    dash = one_col(spark, ["Jan-16"], "string").select(parse_month_label("v", "MMM-yy")).first()[0]
    assert dash == D(2016, 1, 1)
    lab = one_col(spark, [D(2016, 1, 20)], "date").select(month_label("v")).first()[0]
    assert lab == "Jan16"


def test_parse_iso_date(spark):
    df = one_col(spark, ["2021-01-05", "2021-13-40", "n/a", None], "string")
    assert [r[0] for r in df.select(parse_iso_date("v")).collect()] == [D(2021, 1, 5), None, None, None]


def test_share_pct(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (None, 5), (3, None)], "p bigint, t bigint")
    got = [r[0] for r in df.select(share_pct("p", "t")).collect()]
    assert got == [25.0, None, None, None]


def test_csv_fields_quotes_commas_and_blanks(spark):
    lines = ['"Farms, forests  [01]","1,000",,"x"', 'a,"say ""hi""",', '', '"only"']
    df = one_col(spark, lines, "string")
    got = [r[0] for r in df.select(csv_fields("v")).collect()]
    assert got == [["Farms, forests  [01]", "1,000", "", "x"], ["a", 'say "hi"', ""], [""], ["only"]]


def test_csv_fields_strips_one_carriage_return(spark):
    df = one_col(spark, ["Jan-16,6.4,5\r"], "string")
    assert df.select(csv_fields("v", strip_cr=True)).first()[0] == ["Jan-16", "6.4", "5"]
