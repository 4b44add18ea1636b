"""Reference SQL (DuckDB dialect) for the price jobs, used by the tests."""


def _ws(d: str) -> str:
    return f"({d} - CAST((dayofweek({d}) + 2) % 7 AS INTEGER))"


_CHECKED = """
r AS (SELECT *, CASE
        WHEN body IS NULL OR trim(body) = '' THEN 'no_body'
        WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
        WHEN json_extract(body, '$."Meta Data"') IS NULL
          OR json_extract(body, '$."Time Series (Daily)"') IS NULL
          OR json_type(body, '$."Meta Data"') <> 'OBJECT'
          OR json_extract(body, '$."Meta Data"."2. Symbol"') IS NULL THEN 'missing_keys'
        END AS reason
      FROM price_responses)"""

_BARS = f"""{_CHECKED},
v AS (SELECT response_id, fetched_at,
             regexp_replace(json_extract_string(body, '$."Meta Data"."2. Symbol"'), '\\.TRT$', '') AS ticker,
             json_extract(body, '$."Time Series (Daily)"') AS ts
      FROM r WHERE reason IS NULL),
e AS (SELECT response_id, fetched_at, ticker, ts, unnest(json_keys(ts)) AS k FROM v),
b AS (SELECT ticker, CAST(try_strptime(k, '%Y-%m-%d') AS DATE) AS obs_date, response_id, fetched_at,
             TRY_CAST(json_extract_string(ts, '$."' || k || '"."1. open"') AS DOUBLE) AS open,
             TRY_CAST(json_extract_string(ts, '$."' || k || '"."2. high"') AS DOUBLE) AS high,
             TRY_CAST(json_extract_string(ts, '$."' || k || '"."3. low"') AS DOUBLE) AS low,
             TRY_CAST(json_extract_string(ts, '$."' || k || '"."4. close"') AS DOUBLE) AS close,
             TRY_CAST(json_extract_string(ts, '$."' || k || '"."5. volume"') AS BIGINT) AS volume
      FROM e),
bars AS (SELECT ticker, obs_date, open, high, low, close, volume,
                CAST(isodow(obs_date) AS INTEGER) AS iso_weekday
         FROM b WHERE obs_date >= DATE '2019-01-01'
         QUALIFY row_number() OVER (PARTITION BY ticker, obs_date
                                    ORDER BY fetched_at DESC, response_id DESC) = 1)"""

LAND_DAILY_BARS = f"WITH {_BARS} SELECT * FROM bars"

INVALID_PRICE_RESPONSES = f"""WITH {_CHECKED}
SELECT response_id, symbol, fetched_at, http_status, reason FROM r WHERE reason IS NOT NULL"""

PARSE_PRICE_PAYLOADS = f"""WITH {_CHECKED}
SELECT response_id, symbol, fetched_at,
       regexp_replace(json_extract_string(body, '$."Meta Data"."2. Symbol"'), '\\.TRT$', '') AS ticker,
       CAST(try_strptime(json_extract_string(body, '$."Meta Data"."3. Last Refreshed"'), '%Y-%m-%d') AS DATE)
         AS last_refreshed,
       json_extract_string(body, '$."Meta Data"."4. Output Size"') AS output_size,
       json_extract_string(body, '$."Meta Data"."5. Time Zone"') AS time_zone,
       CAST(len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) AS INTEGER) AS n_entries
FROM r WHERE reason IS NULL"""

FRIDAY_BAR_COUNTS = f"""WITH {_BARS}
SELECT ticker, count(*) AS friday_bars FROM bars WHERE iso_weekday = 5 GROUP BY 1"""

BAR_COUNTS_BY_TICKER = f"""WITH {_BARS}
SELECT ticker, count(*) AS n_bars, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM bars GROUP BY 1"""

WEEKLY_MEAN_CLOSE = f"""WITH {_BARS}
SELECT ticker, {_ws('obs_date')} AS week_start, avg(close) AS avg_close, count(*) AS n_bars
FROM bars GROUP BY ALL"""

WEEKLY_BAR_SUMMARY = f"""WITH {_BARS}
SELECT ticker, {_ws('obs_date')} AS week_start, min(low) AS week_low, max(high) AS week_high,
       avg(close) AS avg_close, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_bars
FROM bars GROUP BY ALL"""

BAR_QUALITY_ISSUES = f"""WITH {_BARS},
q AS (SELECT ticker, obs_date,
             concat_ws(',', CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
                       CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
                       CASE WHEN volume IS NULL THEN 'volume' END) AS missing,
             coalesce(low > high, false) AS inverted FROM bars)
SELECT * FROM q WHERE missing <> '' OR inverted"""

WATCHLIST_SYMBOLS = """
SELECT upper(trim(symbol)) AS symbol, count(*) AS n_lines, min(line_no) AS first_line_no
FROM watchlist WHERE trim(symbol) <> '' GROUP BY 1"""

WATCHLIST_FETCH_COVERAGE = f"""WITH {_CHECKED},
s AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM watchlist WHERE trim(symbol) <> '')
SELECT s.symbol, count(r.response_id) AS n_responses,
       count(CASE WHEN r.reason IS NULL THEN 1 END) AS n_valid,
       max(CASE WHEN r.reason IS NULL THEN r.fetched_at END) AS last_valid_fetch
FROM s LEFT JOIN r ON upper(trim(r.symbol)) = s.symbol GROUP BY 1"""

TICKER_FETCH_FRESHNESS = f"""WITH {_BARS},
f AS (SELECT CASE WHEN reason IS NULL
                  THEN regexp_replace(json_extract_string(body, '$."Meta Data"."2. Symbol"'), '\\.TRT$', '')
                  ELSE regexp_replace(upper(trim(symbol)), '\\.TRT$', '') END AS ticker, fetched_at FROM r),
l AS (SELECT ticker, max(fetched_at) AS latest_fetch FROM f GROUP BY 1),
d AS (SELECT ticker, max(obs_date) AS last_bar FROM bars GROUP BY 1)
SELECT ticker, last_bar, latest_fetch,
       CAST(date_diff('day', last_bar, CAST(latest_fetch AS DATE)) AS INTEGER) AS days_behind
FROM l LEFT JOIN d USING (ticker)"""

SPLIT_ADJUSTED_CLOSES = f"""WITH {_BARS.replace("FROM price_responses", "FROM traded_responses")},
l AS (SELECT ticker, ex_date, ratio FROM (
        SELECT regexp_replace(upper(trim(symbol)), '\\.TRT$', '') AS ticker, ex_date, new_shares / old_shares AS ratio,
               row_number() OVER (PARTITION BY regexp_replace(upper(trim(symbol)), '\\.TRT$', ''), ex_date
                                  ORDER BY announced_at DESC NULLS LAST, split_id DESC) AS n
        FROM share_splits WHERE ex_date IS NOT NULL AND new_shares > 0 AND old_shares > 0) WHERE n = 1),
f AS (SELECT b.ticker, b.obs_date, b.close, b.volume,
             coalesce((SELECT product(ratio) FROM l WHERE l.ticker = b.ticker AND l.ex_date > b.obs_date), 1.0) AS factor
      FROM bars b)
SELECT ticker, obs_date, close, factor, close / factor AS adjusted_close, volume * factor AS adjusted_volume FROM f"""

STALE_TICKERS = f"""WITH {_CHECKED},
h AS (SELECT CASE WHEN reason IS NULL THEN regexp_replace(json_extract_string(body, '$."Meta Data"."2. Symbol"'), '\\.TRT$', '')
                  ELSE regexp_replace(upper(trim(symbol)), '\\.TRT$', '') END AS ticker, fetched_at, reason IS NULL AS valid FROM r),
s AS (SELECT DISTINCT ticker, fetched_at AS quiet_since FROM h
      WHERE valid OR fetched_at = (SELECT min(fetched_at) FROM h f WHERE f.ticker = h.ticker)),
e AS (SELECT *, quiet_since + INTERVAL 90 DAYS AS alarm_at,
             (SELECT min(fetched_at) FROM h n WHERE n.ticker = s.ticker AND valid AND fetched_at > quiet_since) AS resumed_at FROM s)
SELECT * FROM e WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM h)) > alarm_at"""
