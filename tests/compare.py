"""Compare a Spark result with rows computed by DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("health_reports", "region_names", "price_responses", "watchlist",
          "sector_report_lines", "rate_report_lines", "whatif_rows",
          "census_areas", "traded_responses", "share_splits")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return str(v)


def _sorted(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def differences(spark_df, columns: list[str], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the Spark DataFrame holds exactly the expected rows (any order; doubles
    compared with a relative tolerance), else a short description of a difference."""
    if list(spark_df.columns) != list(columns):
        return f"columns {spark_df.columns} != {columns}"
    a, b = _sorted(spark_df.collect()), _sorted(expected)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(columns, ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                continue
            return f"row {i} column {c}: {x!r} != {y!r}"
    return None
