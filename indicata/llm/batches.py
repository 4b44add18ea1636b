"""Bounded amounts of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_BYTES = 1 << 23


def in_slices(batches: Iterable[pa.RecordBatch], text: int = 1, most_bytes: int = MOST_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices with at most ``most_bytes`` of text in column ``text``;
    a longer text has a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])
