"""Bottom-k sketches: small fingerprints that tell how much two texts share.

A sketch holds the smallest hashes of a text's shingles.  Sketches of parts merge into
that of the whole, and two of them estimate resemblance, containment and the number of
different shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicata.llm.batches import in_slices

#: Characters in a shingle.  Each character closes one; before the text there is nothing,
#: so even a short text has as many shingles as characters.
SHINGLE = 12
SKETCH_SIZE = 128
HASH_BITS = 40
_BYTES = HASH_BITS // 8
#: Characters hashed at a time; longer texts are sketched in parts.
_PART = 1 << 17


def _shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the shingle that starts at each code point, as far as there are whole ones."""
    base = 0x9E3779B97F4A7C15
    hashes, width, done = codes.astype(np.uint64) + np.uint64(1), 1, None
    left, offset = SHINGLE, 0
    while left:  # a shingle is put together from runs of 1, 2, 4, ... characters
        if left & width:
            part = hashes[offset:]
            done = part if done is None else done[:len(part)] * np.uint64(pow(base, width, 1 << 64)) + part
            left, offset = left - width, offset + width
        if left:
            hashes = hashes[:-width] * np.uint64(pow(base, width, 1 << 64)) + hashes[width:]
            width *= 2
    done = done[:len(codes) - SHINGLE + 1]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        done = (done ^ (done >> np.uint64(shift))) * np.uint64(factor)
    return (done ^ (done >> np.uint64(31))) >> np.uint64(64 - HASH_BITS)


def _smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest different hashes, in order."""
    if len(hashes) > 8 * size:  # as a rule, enough are below this bound
        few = np.unique(hashes[hashes < (4 * size << HASH_BITS) // len(hashes)])
        if len(few) >= size:
            return few[:size]
    return np.unique(hashes)[:size]


def sketch_texts(texts: list[str], size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of every text: its smallest shingle hashes, at most ``size``, in order."""
    sketches: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(texts)
    waiting: list[tuple[int, np.ndarray]] = []
    held, before = 0, np.zeros(SHINGLE - 1, np.uint32)

    def settle() -> None:
        hashes, start = _shingle_hashes(np.concatenate([codes for _, codes in waiting])), 0
        for number, codes in waiting:
            own = _smallest(hashes[start:start + len(codes) - SHINGLE + 1], size)
            sketches[number] = merge(sketches[number], own, size) if len(sketches[number]) else own
            start += len(codes)
        waiting.clear()

    for number, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.concatenate((before, codes))
        for start in range(0, len(codes) - SHINGLE + 1, _PART):
            part = codes[start:start + _PART + SHINGLE - 1]
            waiting.append((number, part))
            held += len(part)
            if held >= _PART:
                settle()
                held = 0
    if waiting:
        settle()
    return sketches


def merge(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(one, other)[:size]


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of all shingles of two texts that they have in common."""
    together = merge(one, other, size)
    if not len(together):
        return 1.0
    common = np.intersect1d(one, other, assume_unique=True)
    return float(np.count_nonzero(common <= together[-1])) / len(together)


def distinct_shingles(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of different shingles; exact if there are fewer than ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0 ** HASH_BITS / (float(sketch[-1]) + 1)


def containment(one: np.ndarray, other: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the other has too."""
    own = distinct_shingles(one, size)
    shared = resemblance(one, other, size) * distinct_shingles(merge(one, other, size), size)
    return min(1.0, shared / own) if own else 1.0


def to_bytes(sketch: np.ndarray) -> bytes:
    return sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES:].tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    padded = np.zeros((len(packed) // _BYTES, 8), np.uint8)
    padded[:, 8 - _BYTES:] = np.frombuffer(packed, np.uint8).reshape(-1, _BYTES)
    return padded.view(">u8")[:, 0].astype(np.uint64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, sketch binary), a row per row.  Null and empty
    texts have an empty sketch; other columns are ignored."""

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sketches = sketch_texts([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(to_bytes, sketches), pa.binary())],
                                             ["doc_id", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(sketched, f"doc_id {kind}, sketch binary"))


def merge_sketches(sketches: DataFrame, by: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per value of ``by``, for instance per source, from those of its parts.

    Each task keeps only the smallest hashes of a value before they are shuffled, so a
    value with a large share of all rows costs no more than another.
    """
    places = F.sequence(F.lit(1), F.length("sketch"), F.lit(_BYTES))
    hashes = sketches.where(F.length("sketch") > 0).select(by, F.explode(F.transform(
        places, lambda i: F.substring(F.col("sketch"), i, F.lit(_BYTES)))).alias("hash"))
    rank = F.dense_rank().over(Window.partitionBy(by).orderBy("hash"))
    smallest = hashes.withColumn("rank", rank).where(F.col("rank") <= size).select(by, "hash").distinct()
    return (smallest.groupBy(by).agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
            .select(by, F.unhex(F.array_join(F.transform("hashes", F.hex), "")).alias("sketch")))


EDIT_REPORT = ("doc_id {id}, n_chars long, edited_sha256 string, sketch binary, edited_sketch binary, "
               "near_edited double, near_next double")
_LEAST = -(1 << 63)


def edited(text: str, following: str) -> str:
    """The text with its second half, rounded down, replaced by the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """How sketches respond to a heavy edit and to another text, for every document.

    In falling order of doc_id, each document of ``docs`` (doc_id integer, text) is held
    against the next one, the last against the first, and against its own text with the
    second half replaced by the next one's start.  Null texts count as empty, null ids
    come last, rows that repeat an id follow each other; other columns are ignored.

    Documents are dealt out by ranges of ids.  The first one of each range is sent to the
    range before it as well, so each text is shuffled once and no task needs more than
    its own range.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("key"))
    shares = [(i + 1) / parts for i in range(parts)]
    found = rows.agg(F.percentile_approx("key", F.array(*map(F.lit, shares)), F.lit(100 * parts)).alias("ids"),
                     F.max("key").alias("last")).first()
    #: The largest id of each range.
    ends = np.array(sorted({*(found.ids or []), *([found.last] if found.last is not None else [])}), np.int64)

    @F.pandas_udf("array<int>")
    def ranges(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, keys.to_numpy())
        opens = ends[own] == keys.to_numpy()
        return pd.Series([[r, -1 - (r + 1) % len(ends)] if o else [r] for r, o in zip(own.tolist(), opens)])

    #: A guest closes a range: it is only looked at, as the neighbour of the last one.
    dealt = (rows.withColumn("range", F.explode(ranges("key")))
             .withColumn("guest", F.col("range") < 0)
             .withColumn("range", F.when(F.col("guest"), -1 - F.col("range")).otherwise(F.col("range"))))
    dealt = (dealt.repartitionById(parts, "range")
             .sortWithinPartitions("range", "guest", F.desc("key"), F.xxhash64("text"))
             .select("doc_id", "text", "guest"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in in_slices(batches, most_bytes=1 << 20):
            names, texts, guests = (c.to_pylist() for c in batch.columns)
            held += zip(names, texts, guests, sketch_texts(texts))
            yield report(held)
            held = held[-1:]

    def report(held: list[tuple]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(held, held[1:]) if not a[2]]
        changed = [edited(a[1], b[1]) for a, b in pairs]
        columns = [[a[0] for a, _ in pairs], [len(a[1]) for a, _ in pairs],
                   [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in changed],
                   [to_bytes(a[3]) for a, _ in pairs]]
        sketches = sketch_texts(changed)
        columns += [[to_bytes(s) for s in sketches], [resemblance(a[3], s) for (a, _), s in zip(pairs, sketches)],
                    [resemblance(a[3], b[3]) for a, b in pairs]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], titles)

    schema = EDIT_REPORT.format(id=kind)
    titles = schema.replace(",", "").split()[::2]
    types = [{"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.int64()), pa.int64(), pa.string(), pa.binary(),
             pa.binary(), pa.float64(), pa.float64()]
    return dealt.mapInArrow(compared, schema)
