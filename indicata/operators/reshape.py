"""Generators and reshaping: arrays, maps and wide period columns to long rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(df: DataFrame, array: str, fields: Sequence[str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array-of-struct column, carrying the ``keep``
    columns.  A NULL or empty array yields no rows for its parent.

    With ``fields`` only those struct fields are produced.  They are taken from the
    array as ``array.field`` and zipped back together, which lets the Parquet scan
    read just those nested fields instead of every field of every element.
    """
    keep_cols = [F.col(c) for c in keep]
    all_fields = df.schema[array].dataType.elementType.fieldNames()
    if fields is None or set(fields) >= set(all_fields):
        # Every field is wanted: explode the records as they are.
        out = df.select(*keep_cols, F.inline(F.col(array)))
        return out if fields is None else out.select(*keep, *fields)
    parts = [F.col(f"{array}.{f}").alias(f) for f in fields]
    return df.select(*keep_cols, F.inline(F.arrays_zip(*parts)))


def extract_metadata(df: DataFrame, map_col: str, keys: Mapping[str, str]) -> DataFrame:
    """Promote the wanted entries of a metadata map to columns (``name -> key``);
    other keys are ignored and a missing key gives NULL."""
    return df.withColumns({name: F.try_element_at(F.col(map_col), F.lit(key))
                           for name, key in keys.items()})


def explode_map_series(df: DataFrame, map_col: str, keep: Sequence[str] = (),
                       key_name: str = "key", value_name: str = "value") -> DataFrame:
    """One row per entry of a date-keyed map; NULL or empty maps give no rows."""
    return df.select(*[F.col(c) for c in keep],
                     F.explode(F.col(map_col)).alias(key_name, value_name))


def unpivot_periods(df: DataFrame, ids: Sequence[str], period_cols: Sequence[str],
                    label_name: str = "period", value_name: str = "value") -> DataFrame:
    """Wide period columns to ``(ids..., label, value)`` rows; NULL cells are kept."""
    return df.unpivot(list(ids), list(period_cols), label_name, value_name)


def with_columns_once(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Add columns computed exactly once per row.

    Meant for expensive expressions such as parsing a JSON body or splitting a CSV
    line.  With a plain ``withColumns`` the optimizer moves later filters below
    the projection and substitutes the expression into the filter, so a 200 KB
    body would be parsed once per predicate and once more for the output.  The
    columns are produced by a generator over a one-element array instead, which
    later filters cannot be moved below.
    """
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))
