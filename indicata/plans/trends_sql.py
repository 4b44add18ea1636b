"""Reference SQL (DuckDB dialect) for the trend views."""

from indicata.plans import alignment_sql as A
from indicata.plans import health_sql as H
from indicata.plans import prices_sql as P
from indicata.plans import reports_sql as R

WEEKLY_CASE_GROWTH = f"""WITH n AS ({H.NATIONAL_WEEKLY_ALL_MEASURES}),
g AS (SELECT week_start, cases_per_week, lag(cases_per_week) OVER (ORDER BY week_start) AS prev_cases FROM n)
SELECT week_start, cases_per_week, prev_cases, cases_per_week - prev_cases AS change,
       CASE WHEN prev_cases = 0 THEN NULL ELSE (cases_per_week - prev_cases) / prev_cases * 100 END
         AS pct_change
FROM g"""

ROLLING_WEEKLY_CASES_BY_PROVINCE = f"""WITH p AS ({H.WEEKLY_CASES_BY_PROVINCE})
SELECT code, week_start, cases_per_week,
       CAST(sum(cases_per_week) OVER w AS BIGINT) AS rolling_cases, count(*) OVER w AS n_weeks
FROM p WINDOW w AS (PARTITION BY code ORDER BY week_start
                    RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)"""

CLOSE_RETURN_VS_CASES = f"""WITH c AS ({P.WEEKLY_MEAN_CLOSE}), n AS ({H.NATIONAL_WEEKLY_CASES}),
r AS (SELECT ticker, week_start, avg_close,
             first(avg_close) OVER (PARTITION BY ticker ORDER BY week_start
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS prev_avg_close FROM c)
SELECT week_start, ticker, avg_close, prev_avg_close,
       CASE WHEN prev_avg_close = 0 THEN NULL ELSE (avg_close / prev_avg_close - 1.0) * 100 END
         AS return_pct,
       cases_per_week
FROM r JOIN n USING (week_start)"""

WEEKLY_TEST_POSITIVITY_BY_PROVINCE = f"""WITH p AS ({H.WEEKLY_MEASURES_BY_PROVINCE})
SELECT code, week_start, cases_per_week, tests_per_week,
       CASE WHEN tests_per_week = 0 THEN NULL ELSE cases_per_week / tests_per_week * 100 END
         AS positivity_pct
FROM p"""

SECTOR_OUTPUT_GROWTH = f"""WITH {R.SECTOR_CELLS_CTE},
m AS (SELECT first_field AS label, month_start, avg(value) AS output FROM c GROUP BY 1, 2
      HAVING avg(value) IS NOT NULL),
g AS (SELECT label, month_start, output,
             first(output) OVER (PARTITION BY label ORDER BY month_start
               RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS prev_output FROM m)
SELECT label, month_start, output, prev_output,
       CASE WHEN prev_output = 0 THEN NULL ELSE (output / prev_output - 1.0) * 100 END AS growth_pct
FROM g"""

SECTOR_SHARE_OF_TOTAL = f"""WITH {R.SECTOR_CELLS_CTE},
sec AS (SELECT first_field AS label, month_start, avg(value) AS output FROM c
        WHERE first_field <> 'All sectors  [T000] 3' GROUP BY 1, 2),
tot AS (SELECT month_start, value AS total_output FROM c WHERE first_field = 'All sectors  [T000] 3')
SELECT label, sec.month_start, output, total_output,
       CASE WHEN total_output = 0 THEN NULL ELSE output / total_output * 100 END AS share_pct
FROM sec JOIN tot ON sec.month_start = tot.month_start"""

WEEKLY_MEASURES_VS_CLOSE = f"""WITH n AS ({H.NATIONAL_WEEKLY_ALL_MEASURES}), c AS ({P.WEEKLY_MEAN_CLOSE})
SELECT week_start, ticker, avg_close, cases_per_week, fatalities_per_week, tests_per_week,
       hospitalizations_per_week, criticals_per_week, recoveries_per_week, vaccinations_per_week,
       vaccinated_per_week, boosters_1_per_week, vaccines_distributed_per_week
FROM c JOIN n USING (week_start)"""

BAR_GAPS_BY_TICKER = f"""WITH b AS ({P.LAND_DAILY_BARS}),
s AS (SELECT ticker, min(obs_date) AS first_date, max(obs_date) AS last_date FROM b GROUP BY 1),
d AS (SELECT ticker, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS obs_date
      FROM s)
SELECT d.ticker, d.obs_date, CAST(isodow(d.obs_date) AS INTEGER) AS iso_weekday
FROM d ANTI JOIN b ON d.ticker = b.ticker AND d.obs_date = b.obs_date
WHERE isodow(d.obs_date) <= 5"""


def _monthly_sums():
    from indicata.plans.health import MEASURES
    return ", ".join(f"CAST(sum({m}_per_week) AS BIGINT) AS monthly_{m}" for m in MEASURES), \
        ", ".join(f"monthly_{m}" for m in MEASURES)


PROVINCE_MONTHLY_MEASURES_VS_RATE = f"""WITH p AS ({H.WEEKLY_MEASURES_BY_PROVINCE}),
r AS ({R.JOBLESS_RATE_TABLE}),
pm AS (SELECT code, CAST(date_trunc('month', week_start) AS DATE) AS month_start, {_monthly_sums()[0]}
       FROM p GROUP BY 1, 2)
SELECT code, pm.month_start, {_monthly_sums()[1]}, rate
FROM pm JOIN r ON pm.code = r.region AND pm.month_start = r.month_start"""

UNIT_REPORTING_LAG = """WITH e AS (
  SELECT unit_id, last_updated, unnest(data, recursive := true) FROM health_reports),
m AS (SELECT unit_id, CAST(date_trunc('month', date) AS DATE) AS month_start, max(date) AS last_day,
             min(last_updated) AS first_published FROM e WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT unit_id, month_start, last_day, first_published,
       CAST(CAST(first_published AS DATE) - last_day AS INTEGER) AS lag_days FROM m"""

TICKER_WEEKLY_VOLATILITY = f"""WITH b AS ({P.LAND_DAILY_BARS}), n AS ({H.NATIONAL_WEEKLY_CASES}),
v AS (SELECT ticker, (obs_date - CAST((dayofweek(obs_date) + 2) % 7 AS INTEGER)) AS week_start,
             stddev_samp(close) AS close_stddev, count(close) AS n_closes FROM b GROUP BY 1, 2)
SELECT week_start, ticker, close_stddev, n_closes, cases_per_week FROM v JOIN n USING (week_start)"""

CODE_REVISION_RATE = f"""WITH rev AS ({H.REPORT_REVISIONS}), {H.CURRENT_RECORDS_CTE},
d AS (SELECT cur.code, CAST(date_trunc('month', cur.obs_date) AS DATE) AS month_start,
             CASE WHEN coalesce(rev.changed, false) THEN 1 ELSE 0 END AS revised
      FROM cur LEFT JOIN rev ON cur.unit_id = rev.unit_id AND cur.obs_date = rev.obs_date
      WHERE cur.code IS NOT NULL)
SELECT code, month_start, count(*) AS n_unit_days, CAST(sum(revised) AS BIGINT) AS n_revised,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(revised) / count(*) * 100 END AS revised_pct
FROM d GROUP BY 1, 2"""

LATE_DOCUMENTS_BY_CODE = """WITH d AS (
  SELECT DISTINCT report_id, upper(trim(province)) AS code, last_updated,
         list_max(list_transform(data, lambda x: x.date)) AS last_date
  FROM health_reports WHERE trim(province) <> ''),
f AS (SELECT code, CAST(date_trunc('month', last_date) AS DATE) AS month_start,
             CASE WHEN last_updated > CAST(last_date AS TIMESTAMP) + INTERVAL 30 DAY THEN 1 ELSE 0 END AS late
      FROM d WHERE last_date IS NOT NULL)
SELECT code, month_start, count(*) AS n_documents, CAST(sum(late) AS BIGINT) AS n_late,
       sum(late) / count(*) * 100 AS late_pct
FROM f GROUP BY 1, 2"""


INDICATOR_CORRELATIONS = f"""WITH c AS ({A.WEEKLY_CASES_VS_CLOSE}), v AS ({A.WEEKLY_VACCINATIONS_VS_CLOSE}),
m AS ({A.MONTHLY_CASES_VS_MACRO}),
p AS (SELECT 'cases' AS indicator, 'week' AS period, ticker AS series, cases_per_week AS x, avg_close AS y FROM c
      UNION ALL SELECT 'vaccinations', 'week', ticker, vaccinations_per_week, avg_close FROM v
      UNION ALL SELECT 'cases', 'month', 'total_output', monthly_cases, total_output FROM m
      UNION ALL SELECT 'cases', 'month', 'jobless_rate', monthly_cases, jobless_rate FROM m)
SELECT indicator, period, series, count(*) FILTER (x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) THEN corr(x, y) END AS correlation
FROM p GROUP BY ALL"""

DOWNTURN_AND_RECOVERY = f"""WITH b AS ({P.LAND_DAILY_BARS}), s AS ({R.SECTOR_REPORT_CELLS}),
m AS (SELECT 'ticker' AS kind, ticker AS name, CAST(date_trunc('month', obs_date) AS DATE) AS month,
             avg(close) AS v FROM b GROUP BY ALL HAVING avg(close) IS NOT NULL
      UNION ALL SELECT 'sector', label, month_start, avg(value) FROM s GROUP BY ALL HAVING avg(value) IS NOT NULL),
base AS (SELECT kind, name, round(avg(v), 8) AS baseline FROM m WHERE year(month) = 2019 GROUP BY ALL),
later AS (SELECT kind, name, month, round(v, 8) AS v FROM m WHERE year(month) >= 2020),
t AS (SELECT kind, name, month AS trough_month, v AS trough_value FROM later
      QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY v, month) = 1)
SELECT kind, name, baseline, trough_month, trough_value,
       CASE WHEN baseline <> 0 THEN (trough_value - baseline) / baseline * 100 END AS change_pct,
       (SELECT min(month) FROM later l WHERE l.kind = t.kind AND l.name = t.name AND l.month >= t.trough_month
          AND l.v >= base.baseline) AS recovered_month
FROM base JOIN t USING (kind, name)"""
