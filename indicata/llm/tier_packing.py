"""Hierarchical packing of documents into training sequences of several lengths.

Each document goes to the tier of the shortest context that holds it.  Every tier is
packed on its own, longest first; what is missing in a window is taken from shorter
tiers, whole documents before cut ones.  Windows of one context are then dealt into
training steps of about equal attention cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices
from indicata.llm.tokens import END_OF_TEXT, encoder, vocabulary_path

#: Window lengths, longest first.
CONTEXTS = (1024, 512, 256, 128, 64, 32, 16)
#: Documents are not cut into pieces shorter than this where another choice exists.
LEAST_PIECE = 16
#: Tokens gathered before windows are made; more gives a better fit and takes memory.
BUFFER_TOKENS = 1 << 21
#: Tokens in a training step.
STEP_TOKENS = 1 << 16

PIECES = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, context int, step_group long")

Piece = tuple[int, int, int]  # document, start, end


class TierPacker:
    """Cuts and combines documents of known token counts into full windows."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, least: int = LEAST_PIECE):
        self.contexts, self.least = sorted(contexts, reverse=True), least
        self.pieces: list[list[Piece]] = [[] for _ in range(self.contexts[0] + 1)]
        self.lengths = 0  # bit n is set while a piece of n tokens waits
        self.tokens = 0

    def add(self, document: int, start: int, end: int) -> None:
        if end > start:
            self.pieces[end - start].append((document, start, end))
            self.lengths |= 1 << (end - start)
            self.tokens += end - start

    def _take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def _longest(self, most: int) -> int:
        """Length of the longest waiting piece of at most that many tokens, else 0."""
        return (self.lengths & ((1 << (max(most, 0) + 1)) - 1)).bit_length() - 1 if most > 0 else 0

    def _shortest(self, least: int) -> int:
        """Length of the shortest waiting piece of at least that many tokens, else 0."""
        above = self.lengths >> least
        return least + (above & -above).bit_length() - 1 if above else 0

    def _window(self, context: int) -> list[Piece]:
        """A full window; at least that many tokens must be waiting."""
        window, gap = [], context
        while gap:
            if self.lengths >> gap & 1:
                fit = gap
            elif (fit := self._longest(gap - self.least)) <= 0:
                fit = self._shortest(gap + self.least) or self._shortest(gap) or self._longest(gap)
            document, start, end = self._take(fit)
            if fit > gap:
                self.add(document, start + gap, end)
                end = start + gap
            window.append((document, start, end))
            gap -= end - start
        return window

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Context and pieces of every window that can be filled.  What is left waits for
        more documents, or is returned in ever shorter windows if this is the last call;
        only the very last of these can be incomplete."""
        for context, shorter in zip(self.contexts, [*self.contexts[1:], 0]):
            while self.tokens >= context and (last or self._longest(context) > shorter):
                yield context, self._window(context)
        if last and self.tokens:
            yield self.contexts[-1], self._window(self.tokens)


def step_groups(contexts: list[int], costs: list[int], step_tokens: int) -> list[int]:
    """A group number for each window.  A group has windows of one context; dealing them
    out by falling cost, to and fro, keeps the groups' costs close to each other."""
    group, first = [0] * len(contexts), 0
    for context in sorted(set(contexts), reverse=True):
        own = sorted((i for i, c in enumerate(contexts) if c == context), key=lambda i: -costs[i])
        groups = -(-len(own) * context // step_tokens)
        for rank, i in enumerate(own):
            turn, place = divmod(rank, groups)
            group[i] = first + (groups - 1 - place if turn % 2 else place)
        first += groups
    return group


def pack_in_tiers(docs: DataFrame, *, end_id: int = END_OF_TEXT, vocabulary: str | None = None,
                  contexts: tuple[int, ...] = CONTEXTS, buffer_tokens: int = BUFFER_TOKENS,
                  step_tokens: int = STEP_TOKENS, added: dict[str, int] | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into token sequences of the given contexts.

    Returns one row per piece: its document, the ``start`` and ``length`` of its tokens
    there, ``ids`` (little-endian unsigned 32-bit), the document's token count with the
    closing ``end_id``, and its sequence and ``offset`` in it, with the sequence's
    ``context`` and ``step_group``.  Every token lies in exactly one piece.  A null or
    empty text is a document of one closing id; repeated rows are packed as often as they
    occur; other columns are ignored; an empty table gives no rows.

    Names of tokens in ``added`` become their single ids where they stand in a text;
    without it they are ordinary characters.

    Documents are packed where they are read, in buffers of ``buffer_tokens``, so nothing
    is shuffled and memory doesn't grow with the table.
    """
    path = vocabulary or vocabulary_path()
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(path).encode_with, TierPacker(contexts)
        names: dict[int, tuple[object, np.ndarray]] = {}
        sequence = group = TaskContext.get().partitionId() << 33
        number = waiting = 0

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal sequence, group, names
            made = list(packer.windows(last))
            steps = step_groups([c for c, _ in made],
                                [sum((b - a) ** 2 for _, a, b in w) for _, w in made], step_tokens)
            columns: list[list] = [[] for _ in range(9)]
            for (context, window), step in zip(made, steps):
                offset = 0
                for document, a, b in window:
                    name, ids = names[document]
                    for column, value in zip(columns, (name, a, b - a, ids[a:b].tobytes(), len(ids),
                                                       sequence, offset, context, group + step)):
                        column.append(value)
                    offset += b - a
                sequence += 1
            group += max(steps, default=-1) + 1
            names = {d: names[d] for pieces in packer.pieces for d, _, _ in pieces}
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], titles)

        types, titles = None, schema.replace(",", "").split()[::2]
        for batch in in_slices(batches):
            types = types or [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                              pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for name, ids in zip(batch.column(0).to_pylist(), encode(added or {}, texts)):
                ids = np.append(ids, np.uint32(end_id))
                names[number] = name, ids
                longest = packer.contexts[0]
                for start in range(0, len(ids), longest):
                    packer.add(number, start, min(start + longest, len(ids)))
                number, waiting = number + 1, waiting + len(ids)
                if waiting >= buffer_tokens:
                    yield rows(last=False)
                    waiting = 0
        if types:
            yield rows(last=True)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)
