"""Aggregations.  All are hash aggregations with map-side partial aggregation, so a
hot key (one busy entity, one week) is pre-reduced in every task before the
shuffle and never lands in one task as raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.functions import month_start, week_start


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def weekly_sum_by_key(df: DataFrame, key, date: str, measures: Mapping[str, str],
                      anchor: str = "FRI") -> DataFrame:
    """Sum daily flows per key and week (``{output: input}``), all measures in one
    pass.  NULLs are skipped; an all-NULL week stays NULL."""
    return (df.groupBy(*_as_list(key), week_start(date, anchor).alias("week_start"))
              .agg(*[F.sum(src).alias(out) for out, src in measures.items()]))


def total_across_keys(weekly: DataFrame, measures: Sequence[str],
                      period: str = "week_start") -> DataFrame:
    """Re-aggregate per-key periods into one overall series."""
    return weekly.groupBy(period).agg(*[F.sum(m).alias(m) for m in measures])


def weekly_avg_by_key(df: DataFrame, key, date: str, value: str,
                      out: str = "avg_close", anchor: str = "FRI") -> DataFrame:
    """Unweighted mean of the values present in each key's week, with the number of
    rows in the week (NULL values included in the count)."""
    return (df.groupBy(*_as_list(key), week_start(date, anchor).alias("week_start"))
              .agg(F.avg(value).alias(out), F.count(F.lit(1)).alias("n_bars")))


def monthly_from_weekly(weekly: DataFrame, measures: Mapping[str, str],
                        keys: Sequence[str] = (), week: str = "week_start") -> DataFrame:
    """Sum whole weeks into the month in which each week starts, even when most of
    its days fall in the next month."""
    return (weekly.groupBy(*keys, month_start(week).alias("month_start"))
                  .agg(*[F.sum(src).alias(out) for out, src in measures.items()]))


def avg_by_group(df: DataFrame, key, value: str, out: str = "avg_value",
                 count_out: str | None = None) -> DataFrame:
    """Mean of the non-NULL values per group (NULL when none), optionally with
    their count."""
    aggs = [F.avg(value).alias(out)]
    if count_out:
        aggs.append(F.count(value).alias(count_out))
    return df.groupBy(*_as_list(key)).agg(*aggs)


def max_date_by_key(df: DataFrame, key, date: str, out: str = "latest_date") -> DataFrame:
    """Latest observation date per key."""
    return df.groupBy(*_as_list(key)).agg(F.max(date).alias(out))


def grand_total(df: DataFrame, value: str, out: str = "grand_total") -> DataFrame:
    """Ungrouped sum; always exactly one row (NULL over no values)."""
    return df.agg(F.sum(value).alias(out))


def count_by_key(df: DataFrame, key, out: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_as_list(key)).agg(F.count(F.lit(1)).alias(out))
