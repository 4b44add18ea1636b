"""Reference SQL (DuckDB dialect) for unusual records."""

from indicata.plans.health_sql import CURRENT_RECORDS_CTE

UNUSUAL_DAILY_REPORTS = f"""WITH {CURRENT_RECORDS_CTE},
r AS (SELECT unit_id, obs_date, code, change_cases FROM cur WHERE change_cases IS NOT NULL),
e AS (SELECT r.unit_id, r.obs_date, r.code, r.change_cases, median(o.change_cases) AS expected
      FROM r JOIN r o ON o.unit_id = r.unit_id AND abs(o.obs_date - r.obs_date) IN (7, 14, 21) GROUP BY ALL),
u AS (SELECT e.*, greatest(1, median(abs(o.change_cases - o.expected))) AS usual_deviation
      FROM e JOIN e o ON o.unit_id = e.unit_id AND abs(o.obs_date - e.obs_date) <= 28 GROUP BY ALL)
SELECT * FROM u WHERE abs(change_cases - expected) > 6 * usual_deviation"""
