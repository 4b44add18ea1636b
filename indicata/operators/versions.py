"""Resolve several versions of the same key to the one that wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (put the winning version
    first, e.g. ``[col("updated").desc_nulls_last(), col("id").desc()]``).

    The data is hash-partitioned on the full key, so a key that holds many rows
    of one entity (a busy unit, a long price history) still spreads over many
    tasks: only the versions of one exact key meet in a task.  Spark plans the
    ``row_number() = 1`` filter as a group limit, which also drops losing rows
    before the shuffle when they share a partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__version_rank", F.row_number().over(w))
              .where(F.col("__version_rank") == 1)
              .drop("__version_rank"))
