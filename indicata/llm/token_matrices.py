"""Documents as dense matrices of token ids, ready to be mapped into memory.

Texts become token ids, documents longer than a row are split without loss, and the
pieces are packed into rows by best fit, longest first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices
from indicata.llm.tokens import END_OF_TEXT, encoder, vocabulary_path

CONTEXT = 2048
ROWS = 128
#: Tokens gathered before they are packed; more gives a better fit and takes memory.
BUFFER_TOKENS = 1 << 21

MATRICES = ("rows int, context int, ids binary, position_ids binary, cumulative_lengths array<int>, "
            "doc_ids array<{id}>, doc_starts array<bigint>")


class Capacities:
    """Open rows by the room they have left, in a segment tree of counts: the row with the
    least room that is enough is found in as many steps as the tree has levels."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        if room:
            self.rows[room].append(row)
            self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``least``, and that room."""
        node = self.leaves + least
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], context: int) -> list[list[int]]:
    """Pieces, by number, of each row; no piece may be longer than the context."""
    rows: list[list[int]] = []
    open_rows = Capacities(context)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, room = open_rows.take(lengths[piece]) or (len(rows), context)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        open_rows.put(row, room - lengths[piece])
    return rows


def token_matrices(docs: DataFrame, *, context: int = CONTEXT, rows: int = ROWS, end_id: int = END_OF_TEXT,
                   vocabulary: str | None = None, buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into matrices of at most ``rows`` x ``context`` tokens.

    ``ids`` and ``position_ids`` are little-endian unsigned 16-bit, row by row.  Segments
    run through the flattened matrix: ``cumulative_lengths`` has their bounds from 0 on,
    ``doc_ids`` and ``doc_starts`` tell whose tokens they hold and from where.  Positions
    start again at 0 with each segment.  Each document ends with ``end_id``; the rest of a
    row is filled with it too, as a segment whose ``doc_starts`` is -1.

    A null or empty text is a document of one id; repeated rows are packed each time;
    other columns are ignored.  Documents are packed where they are read, so nothing is
    shuffled.  Write the result with any binary-safe writer, such as Parquet.
    """
    if not end_id < 1 << 16 >= context:
        raise ValueError("ids and positions must fit 16 bits")
    path, kind = vocabulary or vocabulary_path(), docs.schema["doc_id"].dataType.simpleString()
    schema = MATRICES.format(id=kind)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, held, tokens, types = encoder(path).encode, [], 0, None
        for batch in in_slices(batches):
            types = types or [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
                              pa.list_(batch.schema.field(0).type), pa.list_(pa.int64())]
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for name, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids = np.append(ids, end_id).astype("<u2")
                held += [(name, start, ids[start:start + context]) for start in range(0, len(ids), context)]
                tokens += len(ids)
                if tokens >= buffer_tokens:
                    yield from matrices(held, types)
                    held, tokens = [], 0
        if held:
            yield from matrices(held, types)

    def matrices(pieces: list[tuple], types: list) -> Iterator[pa.RecordBatch]:
        packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], context)
        for first in range(0, len(packed), rows):
            segments = []
            for row in packed[first:first + rows]:
                segments += [pieces[i] for i in row]
                if room := context - sum(len(pieces[i][2]) for i in row):
                    segments.append((None, -1, np.full(room, end_id, "<u2")))
            lengths = np.array([len(ids) for _, _, ids in segments])
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            positions = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)).astype("<u2")
            values = [len(packed[first:first + rows]), context, np.concatenate([s[2] for s in segments]).tobytes(),
                      positions.tobytes(), bounds, [s[0] for s in segments], [s[1] for s in segments]]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], titles)

    titles = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)
