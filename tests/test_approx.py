"""Approximate statistics stay within their stated error of the exact answer."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from indicata.functions import week_start
from indicata.plans import health, prices


def within(approx, exact, rel):
    return abs(approx - exact) <= rel * exact and approx >= 1


def test_distinct_units_per_code_week(spark, sf001):
    got = health.approx_units_by_province_week(spark, sf001)
    recs = health.with_code(health.current_records(health.reports(spark, sf001), []))
    exact = recs.groupBy("code", week_start("obs_date").alias("week_start")).agg(
        F.count_distinct("unit_id").alias("exact"))
    rows = got.join(exact, ["code", "week_start"], "full").collect()
    assert rows and all(r.n_units is not None and r.exact is not None for r in rows)
    ok = sum(within(r.n_units, r.exact, 0.05) for r in rows)
    assert ok >= 0.95 * len(rows)


def test_distinct_tickers_per_week(spark, sf001):
    got = prices.approx_distinct_tickers_by_week(spark, sf001)
    exact = prices.bars(spark, sf001).groupBy(week_start("obs_date").alias("week_start")).agg(
        F.count_distinct("ticker").alias("exact"))
    rows = got.join(exact, "week_start", "full").collect()
    assert all(within(r.n_tickers, r.exact, 0.05) for r in rows)


def _rank_ok(values_df, key, value, got, qcols, qs):
    """Each returned value is an actual value whose rank is within 1% of the group's
    count of the exact quantile rank."""
    w = Window.partitionBy(key).orderBy(value)
    ranked = (values_df.select(key, value)
              .withColumn("lo", F.rank().over(w))
              .withColumn("hi", F.count(F.lit(1)).over(w))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key))))
    for qcol, q in zip(qcols, qs):
        j = got.select(key, F.col(qcol).alias(value)).join(ranked, [key, value])
        bad = j.where((F.col("hi") < F.col("n") * (q - 0.01)) | (F.col("lo") > F.col("n") * (q + 0.01) + 1))
        assert bad.count() == 0
        assert j.select(key).distinct().count() == got.count()


def test_weekly_case_quantiles(spark, sf001):
    got = health.approx_weekly_case_quantiles(spark, sf001)
    vals = (health.current_records(health.reports(spark, sf001), ["change_cases"])
            .where("change_cases is not null").withColumn("week_start", week_start("obs_date")))
    _rank_ok(vals, "week_start", "change_cases", got, ["p50_cases", "p90_cases"], [0.5, 0.9])


def test_close_quantiles(spark, sf001):
    got = prices.approx_close_quantiles_by_ticker(spark, sf001)
    vals = prices.bars(spark, sf001).where("close is not null")
    _rank_ok(vals, "ticker", "close", got, ["p10_close", "p50_close", "p90_close"], [0.1, 0.5, 0.9])
