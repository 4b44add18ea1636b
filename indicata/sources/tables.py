"""Landed input tables: one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan ``<tables>/<name>.parquet``.  Filters and column selections applied later
    are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(tables, name))
