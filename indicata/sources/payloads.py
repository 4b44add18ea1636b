"""Type fetched documents (JSON text) against a fixed nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from indicata.operators.reshape import with_columns_once


def parse_payloads(df: DataFrame, body: str, schema: DataType | str, out: str = "payload") -> DataFrame:
    """Add ``out``: the JSON text in ``body`` parsed with ``schema``.

    Parsing runs in the JVM (``from_json``), exactly once per document even when
    later filters and projections use several parsed fields.  Text that is not
    JSON, or not an object, gives a struct of NULLs instead of failing the job;
    callers decide validity from the parsed fields.
    """
    return with_columns_once(df, {out: F.from_json(F.col(body), schema)})
