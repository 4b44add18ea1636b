"""Market price jobs: validate raw price-service responses, quarantine unusable
ones, and land typed daily bars per ticker; weekly and per-ticker summaries.

Input: ``price_responses``, one row per request (``response_id``, requested
``symbol``, ``fetched_at``, ``http_status``, ``body``).  A usable body is a JSON
object with ``Meta Data`` (a map of strings holding ``2. Symbol``) and
``Time Series (Daily)`` (``yyyy-MM-dd`` -> open/high/low/close/volume strings).
The same ticker and day can come in several responses; the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType,
)

from indicata.functions import (
    iso_weekday, normalize_code, parse_iso_date, strip_suffix, typed_fields, week_start,
)
from indicata.operators import (
    count_by_key, explode_map_series, extract_metadata, filter_date_range, filter_weekday, keep_latest,
    weekly_avg_by_key,
)
from indicata.sources import parse_payloads, read_table

# Keys of a price-service response.
META_KEY = "Meta Data"
SERIES_KEY = "Time Series (Daily)"
SYMBOL_KEY = "2. Symbol"
METADATA_KEYS = {"last_refreshed": "3. Last Refreshed", "output_size": "4. Output Size",
                 "time_zone": "5. Time Zone"}
# Per-day fields of the series: (response key, column, type).
PRICE_FIELDS = (("1. open", "open", "double"), ("2. high", "high", "double"),
                ("3. low", "low", "double"), ("4. close", "close", "double"),
                ("5. volume", "volume", "bigint"))
# Exchange suffix removed from symbols to form the ticker.
EXCHANGE_SUFFIX = ".TRT"
# Bars are kept from this day on.
BARS_START = "2019-01-01"

DAY_SCHEMA = StructType([StructField(key, StringType()) for key, _, _ in PRICE_FIELDS])
PAYLOAD_SCHEMA = StructType([
    StructField(META_KEY, MapType(StringType(), StringType())),
    StructField(SERIES_KEY, MapType(StringType(), DAY_SCHEMA)),
])
# For a series with an unreadable day: the text of each, to be parsed on its own.
DAY_TEXTS_SCHEMA = StructType([StructField(SERIES_KEY, MapType(StringType(), StringType()))])

# A response as a service hands it out: the request and the raw text it gave.
RESPONSE_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("symbol", StringType()),
    StructField("fetched_at", TimestampNTZType()), StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

BAR_COLUMNS = ("ticker", "obs_date", "open", "high", "low", "close", "volume", "iso_weekday")


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "price_responses")


def with_payload(resp: DataFrame) -> DataFrame:
    """Parse each body once and flag usable responses (``valid``).  Only where a day can't be
    read is the series parsed again, day by day, so that it costs no other."""
    p = parse_payloads(resp, "body", PAYLOAD_SCHEMA)
    meta, series = F.col(f"payload.`{META_KEY}`"), F.col(f"payload.`{SERIES_KEY}`")
    named = F.array_contains(F.json_object_keys("body"), SERIES_KEY)
    has_series = series.isNotNull() | named
    valid = F.coalesce(F.map_contains_key(meta, SYMBOL_KEY) & has_series, F.lit(False))
    texts = F.from_json("body", DAY_TEXTS_SCHEMA)[SERIES_KEY]
    by_day = F.when(named, F.transform_values(texts, lambda day, text: F.from_json(text, DAY_SCHEMA)))
    series = F.coalesce(series, by_day, F.create_map().cast(PAYLOAD_SCHEMA[SERIES_KEY].dataType))
    return p.withColumns({"meta": meta, "series": series, "valid": valid}).drop("payload")


def invalid_reason():
    """Why a response is unusable: no body, not a JSON object, or missing keys."""
    body = F.col("body")
    return (F.when(body.isNull() | (F.trim(body) == ""), F.lit("no_body"))
             .when(F.json_object_keys(body).isNull(), F.lit("not_json"))
             .otherwise(F.lit("missing_keys")))


def ticker_of(meta_col: str = "meta"):
    return strip_suffix(F.try_element_at(F.col(meta_col), F.lit(SYMBOL_KEY)), EXCHANGE_SUFFIX)


def daily_bars(resp: DataFrame, start: str = BARS_START) -> DataFrame:
    """Typed daily bars, one row per (ticker, obs_date), from ``start`` on.

    Each body is parsed once in the JVM and its series exploded; the latest fetch
    (then the largest ``response_id``) wins for a ticker and day.  Versions are
    resolved on the full (ticker, day) key, so a ticker with a long history
    spreads over many tasks."""
    return latest_bars(bar_versions(with_payload(resp), start))


def latest_bars(versions: DataFrame) -> DataFrame:
    """The latest fetched version of each ticker's day, with the ISO weekday."""
    latest = keep_latest(versions, ["ticker", "obs_date"],
                         [F.col("fetched_at").desc(), F.col("response_id").desc()])
    return latest.select(*BAR_COLUMNS[:-1], iso_weekday("obs_date").alias("iso_weekday"))


def bar_versions(parsed: DataFrame, start: str = BARS_START) -> DataFrame:
    """Every typed bar of the usable responses from ``start`` on, all versions of a day.
    Unreadable values are null; a day without any readable value still counts."""
    days = explode_map_series(parsed.where(F.col("valid")).withColumn("ticker", ticker_of()), "series",
                              keep=["ticker", "response_id", "fetched_at"],
                              key_name="day", value_name="fields")
    days = filter_date_range(days.withColumn("obs_date", parse_iso_date("day")), "obs_date", start)
    return days.select("ticker", "response_id", "fetched_at", "obs_date", *typed_fields("fields", PRICE_FIELDS))


def bars(spark: SparkSession, tables: str) -> DataFrame:
    return daily_bars(responses(spark, tables))


# ------------------------------------------------------------------ query jobs

def land_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Typed daily bars per ticker from 2019-01-01, with the ISO weekday; see
    ``jobs.land_bars`` for the landing with quarantine."""
    return bars(spark, tables)


def invalid_price_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Responses that carry no usable series, with the reason."""
    return quarantined_responses(responses(spark, tables))


def quarantined_responses(resp: DataFrame) -> DataFrame:
    """Unusable responses with the reason."""
    return quarantine_from_parsed(with_payload(resp))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """``quarantined_responses`` over responses already parsed by ``with_payload``."""
    return (parsed.where(~F.col("valid"))
            .select("response_id", "symbol", "fetched_at", "http_status",
                    invalid_reason().alias("reason")))


def parse_price_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Each usable response typed, with its metadata lifted into columns."""
    ok = with_payload(responses(spark, tables)).where(F.col("valid"))
    return extract_metadata(ok, "meta", METADATA_KEYS).select(
        "response_id", "symbol", "fetched_at", ticker_of().alias("ticker"),
        parse_iso_date("last_refreshed").alias("last_refreshed"), "output_size", "time_zone",
        F.size("series").cast("int").alias("n_entries"))


def friday_bar_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per ticker, the number of bars on a Friday (weekly sampling check)."""
    return count_by_key(filter_weekday(bars(spark, tables), "obs_date", 5), "ticker",
                        out="friday_bars")


def bar_counts_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Number of bars and the covered date range per ticker."""
    return (bars(spark, tables).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.min("obs_date").alias("first_date"),
                 F.max("obs_date").alias("last_date")))


def weekly_mean_close(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted mean of the daily closes per ticker and Friday-start week."""
    return weekly_close(bars(spark, tables))


def weekly_close(b: DataFrame) -> DataFrame:
    return weekly_avg_by_key(b, "ticker", "obs_date", "close", out="avg_close")


def weekly_bar_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly low, high, mean close and traded volume per ticker."""
    return (bars(spark, tables)
            .groupBy("ticker", week_start("obs_date").alias("week_start"))
            .agg(F.min("low").alias("week_low"), F.max("high").alias("week_high"),
                 F.avg("close").alias("avg_close"), F.sum("volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("n_bars")))


QUALITY_FIELDS = ("open", "high", "low", "close", "volume")


def bar_quality_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Bars with missing values (listed in field order) or a low above the high."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in QUALITY_FIELDS])
    inverted = F.coalesce(F.col("low") > F.col("high"), F.lit(False))
    out = bars(spark, tables).select("ticker", "obs_date", missing.alias("missing"),
                                     inverted.alias("inverted"))
    return out.where((F.col("missing") != "") | F.col("inverted"))


def watchlist_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Clean key list: symbols trimmed and upper-cased, blank lines dropped, one row
    per symbol with the number of lines giving it and the first line number."""
    return symbols_of(read_table(spark, tables, "watchlist"))


def symbols_of(watchlist: DataFrame) -> DataFrame:
    clean = watchlist.select(normalize_code("symbol").alias("symbol"), "line_no")
    return (clean.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")))


def watchlist_fetch_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per listed symbol: responses received, usable ones, and the last usable fetch.
    Responses are reduced per symbol before the join, so the join is symbol-sized."""
    symbols = watchlist_symbols(spark, tables).select("symbol")
    resp = with_payload(responses(spark, tables))
    per_symbol = (resp.groupBy(normalize_code("symbol").alias("symbol"))
                  .agg(F.count(F.lit(1)).alias("n_responses"),
                       F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
                       F.max(F.when(F.col("valid"), F.col("fetched_at"))).alias("last_valid_fetch")))
    out = symbols.join(per_symbol, on="symbol", how="left")
    return out.select("symbol", F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
                      F.coalesce("n_valid", F.lit(0)).alias("n_valid"), "last_valid_fetch")


def ticker_fetch_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per ticker, the calendar days from its last bar to its latest fetch, to spot
    stale series.

    Unusable responses count as fetches of the symbol they were asked for, so a series
    whose fetches keep failing grows stale.  A response's last day is read off the keys
    of its series; no bar is exploded and one aggregation serves both dates."""
    parsed = with_payload(responses(spark, tables))
    last_day = F.array_max(F.transform(F.map_keys("series"), parse_iso_date))
    has_bars = F.col("valid") & (last_day >= F.lit(BARS_START).cast("date"))
    out = (parsed.select(answered_ticker().alias("ticker"),
                         F.when(has_bars, last_day).alias("day"), "fetched_at")
           .groupBy("ticker").agg(F.max("day").alias("last_bar"), F.max("fetched_at").alias("latest_fetch")))
    return out.withColumn("days_behind", F.datediff(F.to_date("latest_fetch"), F.col("last_bar")))


def split_adjusted_closes(spark: SparkSession, tables: str) -> DataFrame:
    """Daily closes and volumes of prices as traded, restated for every later share split."""
    return adjusted_bars(daily_bars(read_table(spark, tables, "traded_responses")),
                         current_splits(read_table(spark, tables, "share_splits")))


def current_splits(notices: DataFrame) -> DataFrame:
    """``notices`` -> (ticker, ex_date, ratio): the latest notice of each split with a day and
    both share counts; ``ratio`` is the new shares for an old one."""
    known = notices.where("ex_date is not null and new_shares > 0 and old_shares > 0").withColumn(
        "ticker", strip_suffix(normalize_code("symbol"), EXCHANGE_SUFFIX))
    latest = keep_latest(known, ["ticker", "ex_date"], [F.col("announced_at").desc_nulls_last(), F.col("split_id").desc()])
    return latest.select("ticker", "ex_date", (F.col("new_shares") / F.col("old_shares")).alias("ratio"))


def adjusted_bars(b: DataFrame, splits: DataFrame) -> DataFrame:
    """Closes and volumes in today's shares: ``factor`` is the product of all splits after
    the bar's day.  A ticker has few splits, so they travel as one list."""
    per_ticker = splits.groupBy("ticker").agg(F.collect_list(F.struct("ex_date", "ratio")).alias("splits"))
    later = F.filter("splits", lambda s: s.ex_date > F.col("obs_date"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s.ratio), F.lit(1.0))
    return (b.join(per_ticker, "ticker", "left").withColumn("factor", factor)
            .select("ticker", "obs_date", "close", "factor", (F.col("close") / F.col("factor")).alias("adjusted_close"),
                    (F.col("volume") * F.col("factor")).alias("adjusted_volume")))


def answered_ticker():
    """The ticker of a parsed response: its own, or the one asked for if it is unusable."""
    return F.when(F.col("valid"), ticker_of()).otherwise(strip_suffix(normalize_code("symbol"), EXCHANGE_SUFFIX))


QUIET_DAYS = 90


def stale_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Spells of more than 90 days in which a ticker had no usable response; see
    ``streaming.jobs`` for the alarms raised while responses arrive."""
    return quiet_spells(heard_responses(responses(spark, tables)))


def heard_responses(resp: DataFrame) -> DataFrame:
    """(ticker, fetched_at, valid) of every response."""
    return with_payload(resp).select(answered_ticker().alias("ticker"), "fetched_at", "valid")


def outer_responses(heard: DataFrame) -> DataFrame:
    """The first and last of a ticker's usable and unusable responses in every 30 days.

    These are all that matter to quiet spells, since those between them follow each other
    too closely.  However often a ticker is fetched, its rows are bounded by the calendar,
    and rows kept earlier can be joined by new ones and reduced again."""
    span = F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / (QUIET_DAYS // 3 * 86400))
    return (heard.groupBy("ticker", "valid", span.alias("span"))
            .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
            .select("ticker", F.explode(F.array_distinct(F.array("first", "last"))).alias("fetched_at"), "valid"))


def quiet_spells(heard: DataFrame) -> DataFrame:
    """Per ticker the spells of more than ``QUIET_DAYS`` without a usable response.

    A spell begins with the ticker's first response and with each usable one, and ends with
    the next usable one (``resumed_at``) or, so far, with the latest response of any ticker."""
    latest = heard.agg(F.max("fetched_at")).scalar()
    order = Window.partitionBy("ticker").orderBy("fetched_at")
    starts = (outer_responses(heard).groupBy("ticker", "fetched_at").agg(F.max("valid").alias("valid"))
              .withColumn("place", F.row_number().over(order)).where("valid or place = 1"))
    spells = starts.select("ticker", F.col("fetched_at").alias("quiet_since"),
                           (F.col("fetched_at") + F.make_dt_interval(F.lit(QUIET_DAYS))).alias("alarm_at"),
                           F.lead("fetched_at").over(order).alias("resumed_at"))
    return spells.where(F.coalesce("resumed_at", latest) > F.col("alarm_at"))


CLOSE_QUANTILES = (0.1, 0.5, 0.9)
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def approx_close_quantiles_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily closes per ticker,
    from mergeable quantile sketches (no ticker's closes gather in one place)."""
    b = bars(spark, tables).where(F.col("close").isNotNull())
    q = F.percentile_approx("close", list(CLOSE_QUANTILES), QUANTILE_ACCURACY)
    return (b.groupBy("ticker").agg(q.alias("q"))
             .select("ticker", *[F.col("q")[i].alias(f"p{int(p * 100)}_close")
                                 for i, p in enumerate(CLOSE_QUANTILES)]))


def approx_distinct_tickers_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of tickers with a bar in each Friday week (HyperLogLog++)."""
    return (bars(spark, tables).groupBy(week_start("obs_date").alias("week_start"))
            .agg(F.approx_count_distinct("ticker", DISTINCT_RSD).alias("n_tickers")))
