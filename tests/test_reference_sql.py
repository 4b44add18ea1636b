"""Every job that has reference SQL returns exactly the rows DuckDB computes from
the same tables, on the regular and on the odd tables."""

import importlib

import pytest

from tests.compare import differences, duck, sql_rows

MODULES = ("health", "prices", "reports", "alignment", "trends", "outcome", "nowcast",
           "anomalies", "comparisons")


def _pairs():
    out = []
    for m in MODULES:
        plan = importlib.import_module(f"indicata.plans.{m}")
        ref = importlib.import_module(f"indicata.plans.{m}_sql")
        for name in sorted(n for n in dir(ref) if n.isupper() and not n.startswith("_")):
            sql = getattr(ref, name)
            if isinstance(sql, str) and hasattr(plan, name.lower()):
                out.append((name.lower(), getattr(plan, name.lower()), sql))
    return out


PAIRS = _pairs()


def test_every_module_has_pairs():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    cols, rows = sql_rows(duck(tables), sql)
    diff = differences(job(spark, tables), cols, rows)
    assert diff is None, f"{name} on {folder}: {diff}"
