"""Drop the lines that many documents repeat.

Two Bloom filters go over all lines: one of those seen, one of those seen again.  Only
lines in the second, which have probably been repeated, are counted exactly; all others
stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices
from indicata.llm.durable import sent_if_few

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
#: Bits of a filter.  With less than about eight for each line, more lines are counted exactly.
FILTER_BITS = 1 << 27
#: Filters are built in so many parts, each by itself.
PARTS = 256

_SPACE = " \t\n\x0b\x0c\r"
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def long_lines(texts: pa.Array, least_chars: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All lines, the text of each, which of them are long, and the 16-byte digests of those.

    A line is long with ``least_chars`` characters, white space at its ends aside; lines
    that differ only in that or in the case of A-Z have one digest.
    """
    lines = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    text, lines = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy())), lines.flatten()
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=_SPACE))
    long = pc.greater_equal(pc.utf8_length(keys), least_chars)
    digest = xxhash.xxh3_128_digest
    digests = b"".join(map(digest, keys.filter(long).cast(pa.large_binary()).to_pylist()))
    return lines, text, np.flatnonzero(long.to_numpy(zero_copy_only=False)), np.frombuffer(digests, "V16")


def _once_each(text: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every line of a text once: the places of those kept, and a 64-bit mark for each."""
    marks = digests.view("<u8")[::2]
    order = np.lexsort((marks, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(text[order]) != 0) | (marks[order][1:] != marks[order][:-1])
    return order[fresh], marks[order[fresh]]


def _spots(marks: np.ndarray, bits: int) -> np.ndarray:
    """The bits that each mark has in its part of a filter, down the first axis."""
    return np.stack([(marks * odd) >> np.uint64(65 - bits.bit_length()) for odd in _ODD]).astype(np.int64)


def repeated_filter(docs: DataFrame, least_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of lines seen in more than one of ``docs``, as ``PARTS`` rows of bytes.

    Each task hands on eight bytes for every different line; one that it has seen twice
    goes on twice.  A part of the filters is built from all its lines in one go.
    """
    bits = filter_bits // PARTS

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text=0):
            _, text, long, digests = long_lines(batch.column(0), least_chars)
            marks, times = np.unique(_once_each(text[long], digests)[1], return_counts=True)
            for seen in (marks, marks[times > 1]):
                part = (seen % np.uint64(PARTS)).astype(np.int64)
                seen, edges = seen[np.argsort(part, kind="stable")], np.cumsum(np.bincount(part, minlength=PARTS))
                filled = np.flatnonzero(np.diff(edges, prepend=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([p.tobytes() for p in (np.split(seen, edges[:-1])[i] for i in filled)], pa.binary())],
                    ["part", "marks"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, again = None, None, None
        done = lambda: pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])
        for batch in batches:
            for part, marks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part != current:
                    if current is not None:
                        yield done()
                    current, once, again = part, np.zeros(bits, bool), np.zeros(bits, bool)
                spots = _spots(np.frombuffer(marks, np.uint64), bits)
                again[spots[:, once[spots].all(axis=0)]] = True
                once[spots] = True
        if current is not None:
            yield done()

    parts = (docs.select("text").mapInArrow(mark, "part int, marks binary").repartition("part")
             .sortWithinPartitions("part").mapInArrow(build, "part int, bits binary").collect())
    found = np.zeros((PARTS, bits // 8), np.uint8)
    for row in parts:
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found


def _suspects(docs: DataFrame, least_chars: int, filter_bits: int) -> DataFrame:
    """(line, doc_id) of the lines that the second filter holds, once for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, least_chars, filter_bits))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def suspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = shared.value
        for batch in in_slices(batches):
            _, text, long, digests = long_lines(batch.column(1), least_chars)
            kept, marks = _once_each(text[long], digests)
            spots = _spots(marks, again.shape[1] * 8)
            held = (again[(marks % np.uint64(PARTS)).astype(np.int64), spots >> 3] >> (spots & 7)) & 1
            kept = kept[held.all(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in digests[kept]], pa.binary()),
                                              batch.column(0).take(pa.array(text[long][kept]))], ["line", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(suspect, f"line binary, doc_id {kind}")


def drop_repeated_lines(docs: DataFrame, *, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, text, n_lines, n_dropped), a row per row.

    Lines of at least ``least_chars`` characters that ``least_documents`` documents have go
    from all but the one with the largest doc_id.  White space at the ends of a line and the
    case of A-Z make no difference.  ``n_lines`` counts the lines before.

    A null or empty text has one empty line.  Documents without an id count for none and
    keep all lines; rows that share an id count as one document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    suspects = _suspects(docs.where("doc_id is not null"), least_chars, filter_bits)
    repeated = (suspects.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
                .where(F.col("documents") >= least_documents).select("line", "keeper"))
    surplus = sent_if_few(suspects.join(sent_if_few(repeated), "line").where("doc_id <> keeper").select("doc_id", "line"))
    lines = surplus.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))

    @F.arrow_udf("struct<text:string,n_dropped:long>")
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts, gone):
            if drop.is_valid:
                lines, _, long, digests = long_lines(pa.array([text.as_py()]), least_chars)
                dropped = np.isin(digests, np.array(drop.as_py(), "V16"))
                stay = np.ones(len(lines), bool)
                stay[long[dropped]] = False
                rows.append({"text": "\n".join(lines.filter(pa.array(stay)).to_pylist()), "n_dropped": int(dropped.sum())})
            else:
                rows.append(None)
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

    joined = docs.join(lines, F.col("doc_id") == F.col("id"), "left")
    # Only texts that lose a line go through Python.
    kept = without(F.when(F.col("gone").isNotNull(), F.col("text")), F.col("gone"))
    return (joined.withColumn("kept", kept)
            .select("doc_id", F.coalesce("kept.text", "text").alias("text"),
                    (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
                    F.coalesce("kept.n_dropped", F.lit(0)).cast("long").alias("n_dropped")))
