"""Near-duplicates by SimHash, found by exact tiled comparison of fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.components import connected_components
from indicata.llm.durable import durable

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints compared with each other at a time.
TILE = 512
#: A cell with more fingerprints is cut into tiles that are dealt to several tasks.
MOST_IN_CELL = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit is 1
    if it is set in over half the shingles' XXH64 values; repeated shingles count each
    time.  A text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0) + 1
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    set_in = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return hashed(text.cast("string"))


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, fingerprint long), one row per row."""

    return docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"))


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints (unsigned 64-bit, distinct) within ``radius``
    bits of each other, directly or over others: each linked one with the first of its
    group.

    Fingerprints are compared tile by tile, by exclusive-or and bit count.  They are
    ordered by population count, and tiles whose population counts differ by more than
    the radius are skipped.  A fingerprint that has been linked is compared with those
    not linked yet, and then never again.
    """
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    group = np.full(len(prints), -1)
    for first in range(len(prints)):
        if group[first] >= 0:
            continue
        group[first] = first
        frontier = np.array([first])
        while len(frontier):
            found = []
            for part in range(0, len(frontier), TILE):
                tile = frontier[part:part + TILE]
                low, high = np.searchsorted(ones, (ones[tile].min() - radius, ones[tile].max() + radius + 1))
                for start in range(low, high, TILE):
                    rest = start + np.flatnonzero(group[start:min(start + TILE, high)] < 0)
                    near = np.bitwise_count(prints[tile, None] ^ prints[rest]) <= radius
                    found.append(rest[near.any(axis=0)])
                    group[found[-1]] = first
            frontier = np.concatenate(found) if found else frontier[:0]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE,
                      most_in_cell: int = MOST_IN_CELL) -> DataFrame:
    """Distinct ``fingerprint`` values -> links (a, b) that connect all within ``radius``.

    The 64 bits are cut into ``radius`` + 2 bands.  Fingerprints within the radius agree
    in at least two of them, so only those that share two bands, a cell, are compared.
    Cells with more than ``most_in_cell`` fingerprints are cut into tiles of one
    population count each, and only pairs of tiles within the radius are dealt out.
    """
    bands, edges = radius + 2, [64 * i // (radius + 2) for i in range(radius + 3)]
    value = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
             for low, high in zip(edges, edges[1:])]
    cells = [F.struct(F.lit(i * bands + j).alias("bands"), value[i].alias("x"), value[j].alias("y"))
             for i, j in combinations(range(bands), 2)]
    members = prints.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    shared = members.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "cell")

    small = (members.where(F.col("size") <= most_in_cell)
             .groupBy("cell").agg(F.collect_list("fingerprint").alias("prints")).select("prints"))
    parts = F.ceil(F.col("size") / most_in_cell).cast("int")
    own = F.struct(F.bit_count("fingerprint").alias("ones"), F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"))
    other = F.struct((F.bit_count("fingerprint") + F.col("apart")).alias("ones"), F.col("other_part").alias("part"))
    large = (members.where(F.col("size") > most_in_cell).withColumn("parts", parts)
             .withColumn("apart", F.explode(F.array(*map(F.lit, range(-radius, radius + 1)))))
             .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("cell", F.sort_array(F.array(own, other)).alias("tiles"))
             .agg(F.collect_set("fingerprint").alias("prints")).select("prints"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tile_links(x.values.to_numpy().view(np.uint64), radius) for x in batch.column(0)]
            sides = [np.concatenate(x).view(np.int64) if found else np.zeros(0, np.int64)
                     for x in (list(zip(*found)) or [(), ()])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in sides], ["a", "b"])

    return small.unionByName(large).where(F.size("prints") > 1).mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, fingerprint long, component long, component_id), a
    row per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component`` is the smallest fingerprint reachable over links and ``component_id`` the
    smallest doc_id.  Equal fingerprints are
    compared once, whatever the number of copies.  Null and empty texts have fingerprint 0
    and are linked like any other; a null doc_id gets the component of its fingerprint;
    other columns are ignored.
    """
    hashed = durable(simhash(docs, shingle_words))
    distinct = durable(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, max_distance))
    groups = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (hashed.join(groups.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component", "component_id"))
