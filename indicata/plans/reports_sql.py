"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests.  Lines are
split into CSV fields with a regular expression: a leading comma is added so that
every field is matched as a comma followed by a quoted or an unquoted field."""

_FIELDS = r"""list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,"]*)', 1),
     lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                    THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END)"""

SECTOR_CELLS_CTE = f"""
s AS (SELECT line_no, {_FIELDS.format(line='line')} AS f FROM sector_report_lines),
d AS (SELECT line_no, f[1] AS first_field, regexp_replace(f[1], '^\ufeff', '') AS label, f FROM s
      WHERE len(f) = 85 AND trim(regexp_replace(f[1], '^\ufeff', '')) <> ''
        AND regexp_replace(f[1], '^\ufeff', '') <> 'Sector'
        AND len(list_filter(f[2:85], lambda x: trim(x) <> '')) > 0),
c AS (SELECT line_no, first_field, label, CAST(DATE '2016-01-01' + INTERVAL (k - 2) MONTH AS DATE) AS month_start,
             f[k] AS raw, TRY_CAST(replace(f[k], ',', '') AS BIGINT) AS value
      FROM d, unnest(generate_series(2, 85)) t(k))"""

_RATES = f"""
r0 AS (SELECT {_FIELDS.format(line="regexp_replace(line, '\\r$', '')")} AS f FROM rate_report_lines),
r AS (SELECT CAST(try_strptime(f[1], '%b-%y') AS DATE) AS month_start, f FROM r0
      WHERE len(f) = 12 AND regexp_matches(f[1], '^[A-Za-z]{{3}}-[0-9]{{2}}$') AND trim(f[2]) <> ''),
rt AS (SELECT month_start, f FROM r WHERE month_start IS NOT NULL)"""

SECTOR_REPORT_CELLS = f"WITH {SECTOR_CELLS_CTE} SELECT line_no, label, month_start, raw, value FROM c"

SECTOR_AVERAGE_OUTPUT = f"""WITH {SECTOR_CELLS_CTE}
SELECT first_field AS label, avg(value) AS avg_output, count(value) AS n_values FROM c
WHERE first_field <> 'All sectors  [T000] 3' AND month_start BETWEEN DATE '2019-01-01' AND DATE '2021-08-01'
GROUP BY 1"""

SECTOR_AVERAGE_BY_YEAR = f"""WITH {SECTOR_CELLS_CTE}
SELECT first_field AS label, CAST(year(month_start) AS INTEGER) AS year, avg(value) AS avg_output,
       count(value) AS n_values
FROM c WHERE first_field <> 'All sectors  [T000] 3' GROUP BY 1, 2"""

SECTOR_TOTAL_SERIES = f"""WITH {SECTOR_CELLS_CTE}
SELECT line_no, month_start, value AS total_output FROM c WHERE first_field = 'All sectors  [T000] 3'"""

JOBLESS_RATE_TABLE = f"""WITH {_RATES}
SELECT month_start,
       ['national', 'AV', 'BK', 'CL', 'DW', 'EF', 'GH', 'HR', 'KN', 'LM', 'MV'][k - 1] AS region,
       TRY_CAST(trim(f[k]) AS DOUBLE) AS rate
FROM rt, unnest(generate_series(2, 12)) t(k)"""

SECTOR_OUTPUT_VS_JOBLESS_RATE = f"""WITH {SECTOR_CELLS_CTE}, {_RATES}
SELECT c.month_start, strftime(c.month_start, '%b%y') AS month_label, c.value AS total_output,
       TRY_CAST(trim(rt.f[2]) AS DOUBLE) AS jobless_rate
FROM c JOIN rt ON c.month_start = rt.month_start
WHERE c.first_field = 'All sectors  [T000] 3'"""
