"""Reference SQL (DuckDB dialect) for the comparisons."""

from indicata.plans.health_sql import WEEKLY_MEASURES_BY_PROVINCE
from indicata.plans.prices_sql import LAND_DAILY_BARS

_MEASURES = ("cases", "fatalities", "hospitalizations", "vaccinations")

REGION_RATES_PER_CAPITA = f"""WITH w AS ({WEEKLY_MEASURES_BY_PROVINCE}),
p AS (UNPIVOT (SELECT upper(trim(code)) AS code, sum(pop_2020) AS "2020", sum(pop_2021) AS "2021", sum(pop_2022) AS "2022"
               FROM census_areas GROUP BY 1) ON "2020", "2021", "2022" INTO NAME year VALUE population),
r AS (SELECT code, week_start, CAST(population AS BIGINT) AS population,
             {", ".join(f"{m}_per_week * 100000.0 / population AS {m}_per_100k" for m in _MEASURES)}
      FROM w JOIN p USING (code) WHERE population > 0 AND CAST(p.year AS INTEGER) = year(week_start))
SELECT *, CASE WHEN cases_per_100k IS NOT NULL THEN
            CAST(rank() OVER (PARTITION BY week_start ORDER BY cases_per_100k DESC NULLS LAST) AS INTEGER) END AS cases_rank
FROM r"""

CLOSES_AROUND_PUBLICATIONS = f"""WITH b AS (SELECT ticker, obs_date, close FROM ({LAND_DAILY_BARS}) WHERE close IS NOT NULL),
d AS (SELECT DISTINCT ON (report_id) CAST(last_updated AS DATE) AS published_on,
             list_sum(list_transform(data, lambda x: x.change_cases)) AS cases
      FROM health_reports WHERE last_updated IS NOT NULL),
p AS (SELECT published_on, count(*) AS n_reports, CAST(sum(cases) AS BIGINT) AS reported_cases FROM d GROUP BY 1),
x AS (SELECT published_on, ticker, n_reports, reported_cases,
             max(obs_date) FILTER (obs_date < published_on) AS before_date,
             max_by(close, obs_date) FILTER (obs_date < published_on) AS close_before,
             min(obs_date) FILTER (obs_date > published_on) AS after_date,
             min_by(close, obs_date) FILTER (obs_date > published_on) AS close_after
      FROM p CROSS JOIN b GROUP BY ALL)
SELECT *, CASE WHEN close_before <> 0 THEN (close_after - close_before) / close_before * 100 END AS change_pct
FROM x WHERE before_date IS NOT NULL AND after_date IS NOT NULL"""
