"""Reference SQL (DuckDB dialect) for the estimates."""

from indicata.plans.health_sql import WEEKLY_CASES_AS_KNOWN

_KNOWN = WEEKLY_CASES_AS_KNOWN.replace("FROM health_reports", "FROM (SELECT * FROM health_reports WHERE last_updated IS NOT NULL)")

NOWCAST_WEEKLY_CASES = f"""WITH k0 AS ({_KNOWN}), last AS (SELECT max(as_of) AS t FROM k0),
k AS (SELECT *, datediff('month', date_trunc('month', week_start + 6), as_of) AS age FROM k0 WHERE cases_per_week IS NOT NULL),
g AS (SELECT a.age, b.as_of AS seen, a.cases_per_week AS x, b.cases_per_week AS y
      FROM k a JOIN k b ON a.week_start = b.week_start AND b.age = a.age + 1),
f AS (SELECT t.as_of, age, CASE WHEN sum(x) > 0 THEN sum(y) / sum(x) ELSE 1 END AS factor
      FROM (SELECT DISTINCT as_of FROM k) t JOIN g ON seen <= t.as_of GROUP BY ALL)
SELECT as_of, week_start, cases_per_week AS known_cases,
  cases_per_week * coalesce((SELECT product(factor) FROM f WHERE f.as_of = k.as_of AND f.age >= k.age), 1.0) AS estimated_cases,
  (SELECT e.cases_per_week FROM k e, last WHERE e.week_start = k.week_start AND e.as_of = last.t) AS final_cases
FROM k"""
