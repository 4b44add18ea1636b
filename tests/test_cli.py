from indicata.__main__ import main
from indicata.plans import catalog


def test_catalog_lists_query_jobs():
    names = catalog.jobs()
    assert "weekly_cases_vs_close" in names and "reports" not in names
    assert len(names) >= 60


def test_run_writes_a_result(spark, tiny, tmp_path):
    out = str(tmp_path / "weekly")
    assert main(["run", "weekly_cases_by_province", tiny, out]) == 0
    assert spark.read.parquet(out).count() > 0
