"""Cross-checks between jobs: sums agree across daily, weekly and monthly grain,
shares add up, and results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from indicata.plans import alignment, health


def test_daily_weekly_monthly_sums_agree(spark, sf001):
    recs = health.current_records(health.reports(spark, sf001), ["change_cases"])
    daily = recs.agg(F.sum("change_cases")).first()[0]
    weekly = health.national_weekly_cases(spark, sf001).agg(F.sum("cases_per_week")).first()[0]
    monthly = health.monthly_cases_from_weeks(spark, sf001).agg(F.sum("monthly_cases")).first()[0]
    assert daily == weekly == monthly
    by_prov = health.weekly_cases_by_province(spark, sf001).agg(F.sum("cases_per_week")).first()[0]
    blank = health.current_records(health.reports(spark, sf001), ["change_cases"]) \
        .where("code is null").agg(F.sum("change_cases")).first()[0] or 0
    assert by_prov + blank == daily


def test_padding_then_observed_weeks(spark, sf001):
    rows = health.national_weekly_cases(spark, sf001).orderBy("week_start").collect()
    weeks = [r.week_start for r in rows]
    assert len(weeks) == len(set(weeks))
    pads = [r for r in rows if r.is_padding]
    assert pads and all(r.cases_per_week == 0 for r in pads)
    assert max(r.week_start for r in pads) < min(r.week_start for r in rows if not r.is_padding)
    assert str(pads[0].week_start) == "2016-01-01"


def test_shares_add_to_one_hundred(spark, sf001):
    for job in (health.province_latest_share, health.province_latest_vaccination_share):
        total = job(spark, sf001).agg(F.sum("share_pct")).first()[0]
        assert abs(total - 100.0) < 1e-6


def test_panel_does_not_depend_on_partitioning(spark, odd):
    docs = health.reports(spark, odd)
    a = health.current_records(docs)
    b = health.current_records(docs.repartition(13, "report_id"))
    c = health.current_records(docs.coalesce(1))
    assert a.exceptAll(b).count() == 0 and a.exceptAll(c).count() == 0


def test_flagship_uses_padding_for_early_bars(spark, sf001):
    joined = alignment.weekly_cases_vs_close(spark, sf001)
    first = joined.agg(F.min("week_start")).first()[0]
    assert str(first) == "2018-12-28"


def test_unpivot_gives_lines_times_months(spark, odd):
    from indicata.plans import reports

    lines = reports.sector_lines_table(spark, odd)
    kept = reports.sector_lines(lines).count()
    assert reports.sector_cells(lines).count() == kept * (reports.SECTOR_FIELDS - 1)


def test_bars_do_not_depend_on_partitioning(spark, odd):
    from indicata.plans import prices

    resp = prices.responses(spark, odd)
    a = prices.daily_bars(resp)
    b = prices.daily_bars(resp.repartition(7, "symbol"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
