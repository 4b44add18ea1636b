"""Pull the data table out of report-style CSV text.

Statistical reports put titles, unit rows, repeated headers and footnotes around
the table, and some lines are truncated.  Each line is split on its own with
native string functions; only lines with exactly the expected number of fields
are kept.  Further noise (headers, blank labels) is removed by the caller with
``drop_report_noise`` because a real CSV splitter also admits comma-padded title
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions import csv_fields
from indicata.operators.reshape import with_columns_once


def report_records(lines: DataFrame, n_fields: int, line: str = "line",
                   strip_cr: bool = False, out: str = "fields") -> DataFrame:
    """Add ``out`` (the line's fields) and keep the lines with exactly ``n_fields``."""
    # The split runs once per line even though several filters inspect its fields.
    split = with_columns_once(lines, {out: csv_fields(line, strip_cr=strip_cr)})
    return split.where(F.size(out) == n_fields)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """A published report file as (``line_no``, ``line``), each line as it stands, with
    its carriage return.  Line numbers ascend but leave gaps."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))
