"""Reference SQL (DuckDB dialect) for the alignment jobs, built from the SQL of
the series they align."""

from indicata.plans import health_sql as H
from indicata.plans import prices_sql as P
from indicata.plans import reports_sql as R


def _vs_close(nat: str, col: str) -> str:
    return f"""WITH nat AS ({nat}), wmc AS ({P.WEEKLY_MEAN_CLOSE})
SELECT week_start, ticker, {col}, avg_close FROM wmc JOIN nat USING (week_start)"""


WEEKLY_CASES_VS_CLOSE = _vs_close(H.NATIONAL_WEEKLY_CASES, "cases_per_week")
WEEKLY_VACCINATIONS_VS_CLOSE = _vs_close(H.NATIONAL_WEEKLY_VACCINATIONS, "vaccinations_per_week")

WEEKLY_CASES_VS_CLOSE_BY_PROVINCE = f"""WITH p AS ({H.WEEKLY_CASES_BY_PROVINCE}),
wmc AS ({P.WEEKLY_MEAN_CLOSE})
SELECT code, week_start, ticker, cases_per_week, avg_close FROM p JOIN wmc USING (week_start)"""


def _vs_macro(nat: str, measure: str) -> str:
    return f"""WITH nat AS ({nat}), m AS ({R.SECTOR_OUTPUT_VS_JOBLESS_RATE}),
mm AS (SELECT CAST(date_trunc('month', week_start) AS DATE) AS month_start,
              CAST(sum({measure}_per_week) AS BIGINT) AS monthly_{measure} FROM nat GROUP BY 1)
SELECT month_start, total_output, jobless_rate, monthly_{measure} FROM mm JOIN m USING (month_start)"""


MONTHLY_CASES_VS_MACRO = _vs_macro(H.NATIONAL_WEEKLY_CASES, "cases")
MONTHLY_VACCINATIONS_VS_MACRO = _vs_macro(H.NATIONAL_WEEKLY_VACCINATIONS, "vaccinations")

MONTHLY_CLOSE_VS_MACRO = f"""WITH b AS ({P.LAND_DAILY_BARS}), m AS ({R.SECTOR_OUTPUT_VS_JOBLESS_RATE}),
bm AS (SELECT ticker, CAST(date_trunc('month', obs_date) AS DATE) AS month_start, avg(close) AS avg_close
       FROM b GROUP BY 1, 2)
SELECT ticker, bm.month_start, avg_close, total_output, jobless_rate
FROM bm JOIN m ON year(bm.month_start) = year(m.month_start) AND month(bm.month_start) = month(m.month_start)"""

PROVINCE_MONTHLY_CASES_VS_RATE = f"""WITH p AS ({H.WEEKLY_CASES_BY_PROVINCE}),
r AS ({R.JOBLESS_RATE_TABLE}),
pm AS (SELECT code, CAST(date_trunc('month', week_start) AS DATE) AS month_start,
              CAST(sum(cases_per_week) AS BIGINT) AS monthly_cases FROM p GROUP BY 1, 2)
SELECT code, pm.month_start, monthly_cases, rate FROM pm JOIN r ON pm.code = r.region AND pm.month_start = r.month_start"""

# The same from the latest response of each listed symbol alone.
REFRESHED_CASES_VS_CLOSE = f"""WITH latest AS (
  SELECT * FROM price_responses p
  WHERE upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM watchlist)
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY fetched_at DESC, response_id DESC) = 1),
n AS ({H.NATIONAL_WEEKLY_CASES}), c AS ({P.WEEKLY_MEAN_CLOSE.replace('FROM price_responses', 'FROM latest')})
SELECT week_start, ticker, cases_per_week, avg_close FROM n JOIN c USING (week_start)"""
