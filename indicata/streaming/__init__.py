"""Structured Streaming variants of the landing and weekly jobs.

Sources are landed tables read as file streams.  Upserts run in ``foreachBatch``:
each micro-batch is merged into a table partitioned by month, replacing only the
months it touches.  Progress is checkpointed, and a re-run batch merges to the
same result, so a restart after a stop neither loses nor doubles rows.
"""
from indicata.streaming.upsert import merge_into

__all__ = [
    "merge_into",
    
    
    
]
