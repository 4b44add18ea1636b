"""Cut lineage without depending on any one executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir

#: Rows that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so later steps
    read it from there even when executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_few(rows: DataFrame, most: int | None = None) -> DataFrame:
    """``rows`` of bounded width, computed, for a join that sends them to every task if they
    are few and shuffles them otherwise."""
    rows = durable(rows)
    return F.broadcast(rows) if rows.count() <= (BROADCAST_ROWS if most is None else most) else rows
