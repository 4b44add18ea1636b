"""Reference SQL (DuckDB dialect) for the health report jobs, used by the tests to
check the Spark plans on small tables.  Each constant computes what the Spark job
of the same name returns; tables are visible as views under their own names."""

from indicata.plans.health import MEASURES


def _ws(d: str) -> str:
    # Friday on or before d: DuckDB numbers Sunday 0 ... Saturday 6, Friday 5.
    return f"({d} - CAST((dayofweek({d}) + 2) % 7 AS INTEGER))"


_CODE = "CASE WHEN trim(province) <> '' THEN upper(trim(province)) END"

CURRENT_RECORDS_CTE = f"""
elems AS (
  SELECT report_id, unit_id, province, last_updated, unnest(data, recursive := true)
  FROM health_reports
),
cur AS (
  SELECT * EXCLUDE (province), {_CODE} AS code, date AS obs_date FROM elems
  WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, date
                             ORDER BY last_updated DESC NULLS LAST, report_id DESC) = 1
)"""

_CHANGES = ", ".join(f"change_{m}" for m in MEASURES)
_TOTALS = ", ".join(f"total_{m}" for m in MEASURES)


def _sums(measures):
    return ", ".join(f"CAST(SUM(change_{m}) AS BIGINT) AS {m}_per_week" for m in measures)


CURRENT_DAILY_PANEL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT unit_id, obs_date, code, report_id, {_CHANGES}, {_TOTALS} FROM cur"""

WEEKLY_CASES_BY_PROVINCE = f"""WITH {CURRENT_RECORDS_CTE}
SELECT code, {_ws('obs_date')} AS week_start, {_sums(['cases'])}
FROM cur WHERE code IS NOT NULL GROUP BY ALL"""

WEEKLY_VACCINATIONS_BY_PROVINCE = f"""WITH {CURRENT_RECORDS_CTE}
SELECT code, {_ws('obs_date')} AS week_start, {_sums(['vaccinations'])}
FROM cur WHERE code IS NOT NULL GROUP BY ALL"""

WEEKLY_MEASURES_BY_PROVINCE = f"""WITH {CURRENT_RECORDS_CTE}
SELECT code, {_ws('obs_date')} AS week_start, {_sums(MEASURES)}
FROM cur WHERE code IS NOT NULL GROUP BY ALL"""

NATIONAL_WEEKLY_ALL_MEASURES = f"""WITH {CURRENT_RECORDS_CTE}
SELECT {_ws('obs_date')} AS week_start, {_sums(MEASURES)} FROM cur GROUP BY ALL"""


def _padded(measure: str) -> str:
    col = f"{measure}_per_week"
    return f"""WITH {CURRENT_RECORDS_CTE},
obs AS (SELECT {_ws('obs_date')} AS week_start, CAST(SUM(change_{measure}) AS BIGINT) AS {col}
        FROM cur GROUP BY 1),
pad AS (SELECT CAST(w AS DATE) AS week_start FROM
        generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2020-01-17', INTERVAL 7 DAY) t(w)
        WHERE CAST(w AS DATE) < (SELECT min(week_start) FROM obs))
SELECT week_start, {col}, false AS is_padding FROM obs
UNION ALL SELECT week_start, CAST(0 AS BIGINT), true FROM pad"""


NATIONAL_WEEKLY_CASES = _padded("cases")
NATIONAL_WEEKLY_VACCINATIONS = _padded("vaccinations")


def _latest_share(measure: str) -> str:
    return f"""WITH {CURRENT_RECORDS_CTE},
c AS (SELECT * FROM cur WHERE code IS NOT NULL),
l AS (SELECT c.* FROM c JOIN (SELECT code, max(obs_date) AS md FROM c GROUP BY 1) m
      ON c.code = m.code AND c.obs_date = m.md),
g AS (SELECT CAST(sum(total_{measure}) AS BIGINT) AS gt FROM l)
SELECT l.code, coalesce(r.region_name, 'Common') AS region_name, unit_id, obs_date,
       total_cases, total_tests, total_vaccinations, total_recoveries, total_criticals,
       g.gt AS grand_total,
       CASE WHEN g.gt = 0 THEN NULL ELSE total_{measure} / g.gt * 100 END AS share_pct
FROM l LEFT JOIN region_names r ON l.code = r.code CROSS JOIN g"""


PROVINCE_LATEST_SHARE = _latest_share("cases")
PROVINCE_LATEST_VACCINATION_SHARE = _latest_share("vaccinations")

OUTCOME_TRAINING_TABLE = f"""WITH {CURRENT_RECORDS_CTE}
SELECT unit_id, obs_date, CAST(total_cases AS DOUBLE) AS cases, CAST(total_tests AS DOUBLE) AS tests,
       CAST(total_vaccinations AS DOUBLE) AS vaccinations,
       CAST(total_recoveries AS DOUBLE) AS recoveries, CAST(total_criticals AS DOUBLE) AS criticals,
       CAST(total_hospitalizations AS DOUBLE) AS hospitalizations,
       CAST(total_fatalities AS DOUBLE) AS deaths FROM cur"""

LAND_HEALTH_REPORTS = f"""
SELECT DISTINCT report_id, unit_id, {_CODE} AS code, last_updated,
       CAST(len(data) AS INTEGER) AS n_records,
       list_min(list_transform(data, lambda x: x.date)) AS first_date,
       list_max(list_transform(data, lambda x: x.date)) AS last_date
FROM health_reports
WHERE trim(province) <> '' AND last_updated IS NOT NULL AND len(data) > 0"""

LATE_REPORT_DOCUMENTS = f"""
SELECT DISTINCT report_id, unit_id, code, last_date, last_updated,
       CAST(CAST(last_updated AS DATE) - last_date AS INTEGER) AS lag_days
FROM (SELECT report_id, unit_id, {_CODE} AS code, last_updated,
             list_max(list_transform(data, lambda x: x.date)) AS last_date FROM health_reports) d
WHERE last_updated IS NOT NULL AND last_date IS NOT NULL
  AND last_updated > CAST(last_date AS TIMESTAMP) + INTERVAL 30 DAY"""

TOTALS_CONSISTENCY_CHECK = f"""WITH {CURRENT_RECORDS_CTE},
p AS (SELECT unit_id, obs_date,
             lag(total_cases) OVER (PARTITION BY unit_id ORDER BY obs_date) AS prev_total,
             change_cases, total_cases FROM cur)
SELECT *, total_cases - prev_total - change_cases AS gap FROM p
WHERE prev_total IS NOT NULL AND change_cases IS NOT NULL AND total_cases IS NOT NULL
  AND total_cases <> prev_total + change_cases"""

NEGATIVE_CASE_CORRECTIONS = f"""WITH {CURRENT_RECORDS_CTE}
SELECT unit_id, obs_date, code, change_cases FROM cur WHERE change_cases < 0"""

REGION_NAME_LOOKUP = f"""
SELECT d.code, coalesce(r.region_name, 'Common') AS region_name,
       count(DISTINCT report_id) AS n_documents
FROM (SELECT report_id, {_CODE} AS code FROM health_reports) d
LEFT JOIN region_names r ON d.code = r.code GROUP BY ALL"""

LATEST_REPORT_DATE_BY_PROVINCE = f"""WITH {CURRENT_RECORDS_CTE},
c AS (SELECT * FROM cur WHERE code IS NOT NULL),
m AS (SELECT code, max(obs_date) AS latest_date FROM c GROUP BY 1)
SELECT m.code, latest_date, count(DISTINCT unit_id) AS n_units
FROM m JOIN c ON c.code = m.code AND c.obs_date = m.latest_date GROUP BY ALL"""

NATIONAL_LATEST_TOTALS = f"""WITH {CURRENT_RECORDS_CTE},
l AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY obs_date DESC) = 1)
SELECT CAST(sum(total_cases) AS BIGINT) AS total_cases,
       CAST(sum(total_fatalities) AS BIGINT) AS total_fatalities,
       CAST(sum(total_tests) AS BIGINT) AS total_tests,
       CAST(sum(total_vaccinations) AS BIGINT) AS total_vaccinations,
       count(*) AS n_units FROM l"""

PROVINCE_WEEKLY_SHARE = f"""WITH {CURRENT_RECORDS_CTE},
p AS (SELECT code, {_ws('obs_date')} AS week_start, CAST(SUM(change_cases) AS BIGINT) AS cases_per_week
      FROM cur WHERE code IS NOT NULL GROUP BY ALL),
n AS (SELECT {_ws('obs_date')} AS week_start, CAST(SUM(change_cases) AS BIGINT) AS national_cases
      FROM cur GROUP BY ALL)
SELECT code, week_start, cases_per_week, national_cases,
       CASE WHEN national_cases = 0 THEN NULL ELSE cases_per_week / national_cases * 100 END AS share_pct
FROM p JOIN n USING (week_start)"""

TOP_WEEKS_BY_NATIONAL_CASES = f"""WITH {CURRENT_RECORDS_CTE},
n AS (SELECT {_ws('obs_date')} AS week_start, CAST(SUM(change_cases) AS BIGINT) AS cases_per_week
      FROM cur GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY cases_per_week DESC, week_start) AS INTEGER) AS rank,
       week_start, cases_per_week
FROM n WHERE cases_per_week IS NOT NULL ORDER BY rank LIMIT 10"""

REPORT_REVISIONS = """WITH elems AS (
  SELECT report_id, unit_id, last_updated, unnest(data, recursive := true) FROM health_reports),
e AS (SELECT DISTINCT report_id, unit_id, last_updated, date, change_cases FROM elems
      WHERE date IS NOT NULL)
SELECT unit_id, date AS obs_date, count(DISTINCT report_id) AS n_versions,
       min(last_updated) AS first_updated, max(last_updated) AS last_updated,
       count(DISTINCT coalesce(CAST(change_cases AS VARCHAR), 'null')) > 1 AS changed
FROM e GROUP BY 1, 2 HAVING count(DISTINCT report_id) >= 2"""

REPEATED_REPORT_ROWS = """
SELECT report_id, count(*) AS n_copies FROM health_reports GROUP BY 1 HAVING count(*) > 1"""

MONTHLY_CASES_FROM_WEEKS = f"""WITH w AS ({NATIONAL_WEEKLY_CASES})
SELECT CAST(date_trunc('month', week_start) AS DATE) AS month_start,
       CAST(sum(cases_per_week) AS BIGINT) AS monthly_cases, count(*) AS n_weeks
FROM w GROUP BY 1"""

WEEKLY_CASES_AS_KNOWN = f"""WITH m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(last_updated)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(last_updated)) + INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS as_of FROM health_reports),
e AS (SELECT report_id, unit_id, last_updated, unnest(data, recursive := true) FROM health_reports),
k AS (SELECT as_of, date, change_cases FROM m JOIN e ON last_updated IS NULL OR last_updated < as_of
      WHERE date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY as_of, unit_id, date
                                 ORDER BY last_updated DESC NULLS LAST, report_id DESC) = 1)
SELECT as_of, {_ws('date')} AS week_start, CAST(sum(change_cases) AS BIGINT) AS cases_per_week
FROM k GROUP BY ALL"""

PROVINCE_WEEKLY_EXPORTS = f"""WITH c AS ({WEEKLY_CASES_BY_PROVINCE}), v AS ({WEEKLY_VACCINATIONS_BY_PROVINCE})
SELECT code, 'cases' AS measure, week_start, region_name || ' Cases/Week' AS label, cases_per_week AS value
FROM c JOIN region_names USING (code)
UNION ALL SELECT code, 'vaccinations', week_start, region_name || ' Vaccines/Week', vaccinations_per_week
FROM v JOIN region_names USING (code)"""
