"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.functions import iso_weekday


def project_fields(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename, copy or reach into nested fields: ``{output: source}`` where a
    source is a column path such as ``"rec.total_cases"`` or a Column."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in mapping.items()])


def slice_by_key(df: DataFrame, key: str, value, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of one key value, optionally relabelling measures for that key."""
    out = df.where(F.col(key) == F.lit(value))
    return out.withColumnsRenamed(dict(labels)) if labels else out


def filter_date_range(df: DataFrame, date: str, start, end=None) -> DataFrame:
    """Inclusive range; ``end=None`` leaves it open-ended.  Literal bounds let the
    predicate reach the Parquet scan."""
    c = F.col(date)
    cond = c >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return df.where(cond)


def filter_weekday(df: DataFrame, date: str, iso_day: int = 5) -> DataFrame:
    """Rows falling on one ISO weekday (Friday = 5 by default)."""
    return df.where(iso_weekday(date) == iso_day)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL.  NaN counts as a value and is kept
    (``dropna`` would drop it)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def drop_report_noise(df: DataFrame, label: str, header_values: Sequence[str],
                      required: Sequence[str]) -> DataFrame:
    """Drop embedded header rows (label equal to a header value), rows with a blank
    label, and rows where every ``required`` cell is blank."""
    lab = F.col(label)
    any_value = reduce(lambda a, b: a | b, [~_blank(c) for c in required])
    return df.where(~_blank(label) & ~lab.isin(list(header_values)) & any_value)


def _blank(name: str) -> Column:
    return F.coalesce(F.trim(F.col(name)) == "", F.lit(True))


def split_total_rows(df: DataFrame, label: str, total: str) -> tuple[DataFrame, DataFrame]:
    """Separate the grand-total series (exact label match, no trimming) from the rest."""
    is_total = F.col(label).eqNullSafe(F.lit(total))
    return df.where(is_total), df.where(~is_total)


def keep_valid_payloads(df: DataFrame, body: str, required_keys: Sequence[str]) -> DataFrame:
    """Responses whose body is a JSON object holding every required top-level key."""
    keys = F.json_object_keys(F.col(body))
    cond = reduce(lambda a, b: a & b, [F.coalesce(F.array_contains(keys, k), F.lit(False))
                                       for k in required_keys])
    return df.where(cond)
