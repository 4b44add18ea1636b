"""Jobs on small inputs whose answers are worked out by hand."""

from datetime import date as D

from indicata.plans import health, outcome
from indicata.plans.trends import _correlations


def test_backtest_never_looks_past_the_cutoff(spark, monkeypatch):
    def rows(late):
        # Made-up levels of two units; the second reports only from April on.
        days = [(1, D(2021, m, d), float(m * 10 + d)) for m in (1, 2, 4) for d in (1, 2, 3)]
        days += [(2, D(2021, 4, 1), 7.0), (1, D(2021, 7, 1), late)]
        return spark.createDataFrame(
            [(u, day, *[v] * 7) for u, day, v in days],
            "unit_id long, obs_date date, " + ", ".join(f"{c} double" for c in outcome.REQUIRED))

    found = []
    for late in (100.0, 9000.0):
        monkeypatch.setattr(outcome, "training_rows", lambda s, t, late=late: rows(late))
        found.append({r.cutoff: r for r in outcome.backtest_outcome_model(spark, "").collect()})
    april = found[0][D(2021, 4, 1)]
    assert set(found[0]) == {D(2021, 4, 1), D(2021, 7, 1)} and april == found[1][D(2021, 4, 1)]
    assert (april.n_fitted, april.n_scored) == (6, 4)
    # Carried forward: 23 against 41, 42 and 43, and nothing against the new unit's 7.
    assert abs(april.naive_rmse - ((18**2 + 19**2 + 20**2 + 7**2) / 4) ** 0.5) < 1e-9


def test_weeks_as_known_follow_publication(spark, tmp_path):
    # Made-up documents: a day reported as 5, corrected to 9 in March; another in April.
    docs = [(1, "2021-01-31 23:00:00", "2021-01-01", 5), (2, "2021-03-01 00:00:00", "2021-01-01", 9),
            (3, "2021-04-02 00:00:00", "2021-01-07", 1)]
    (spark.createDataFrame(docs, "report_id long, at string, day string, cases long")
     .selectExpr("report_id", "1L AS unit_id", "'AV' AS province", "CAST(at AS timestamp_ntz) AS last_updated",
                 "array(named_struct('date', date(day), 'change_cases', cases)) AS data")
     .write.parquet(str(tmp_path / "health_reports.parquet")))
    got = {r.as_of: r.cases_per_week for r in health.weekly_cases_as_known(spark, str(tmp_path)).collect()}
    assert got == {D(2021, 2, 1): 5, D(2021, 3, 1): 5, D(2021, 4, 1): 9, D(2021, 5, 1): 10}


def test_correlation_needs_pairs_that_vary(spark):
    pairs = [("up", 1, 2.0), ("up", 2, 4.0), ("up", 3, 6.0), ("up", None, 1.0), ("flat", 1, 5.0), ("flat", 2, 5.0),
             ("one", 1, 1.0), ("none", None, 1.0)]
    df = spark.createDataFrame(pairs, "series string, level long, value double").selectExpr(
        "'cases' AS indicator", "'week' AS period", "*")
    got = {r.series: (r.n_pairs, r.correlation) for r in _correlations(df).collect()}
    assert got == {"up": (3, got["up"][1]), "flat": (2, None), "one": (1, None), "none": (0, None)}
    assert abs(got["up"][1] - 1) < 1e-12
