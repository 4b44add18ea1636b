"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a few words in a row are compared in full:
the longest passage that both have is marked in both, then the longest of what is left,
and so on.  The marked share of the item tells how much of it the document gives away,
in whatever order its parts stand there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices

#: Shortest passage that counts, in words.  An item with fewer must be there as a whole.
LEAST_WORDS = 5
#: Share of an item's words that must lie in such passages.
LEAST_COVERAGE = 0.8
#: Characters of benchmark text that are sent to every task at a time.
BLOCK_CHARS = 1 << 25

_BASE = 0x9E3779B97F4A7C15
FOUND = ("doc_id {doc}, item_id {item}, coverage double, matched_words int, "
         "tiles array<struct<item_word:int,doc_word:int,words:int>>")


#: Scripts written without spaces, in which every character counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words one after the other, and where each text's begin.  A word is
    what stands between white space, in lower case and without punctuation, or a character
    of a script without spaces."""
    words = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\pL\pM\pN]+", "")
    parts = pc.utf8_split_whitespace(pc.replace_substring_regex(bare, _UNSPACED, r" \1 "))
    flat = parts.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()], np.uint64)
    hashes = hashes[flat.indices.to_numpy()] if len(hashes) else hashes
    first, word = parts.offsets.to_numpy() - parts.offsets[0].as_py(), coded.indices.to_numpy()
    count = np.diff(first)[word] if len(word) else np.zeros(0, np.int64)
    place = np.arange(count.sum()) + np.repeat(first[word] - np.cumsum(count) + count, count) if len(word) else count
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy())), count)
    kept = hashes[place] != 0
    return hashes[place][kept], np.searchsorted(text[kept], np.arange(len(texts) + 1))


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of every ``length`` words in a row."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i:i + len(total)]
    return total


def _rolling(hashes: np.ndarray) -> np.ndarray:
    sums = [0]
    for value in hashes.tolist():
        sums.append((sums[-1] * _BASE + value) & 0xFFFFFFFFFFFFFFFF)
    return np.array(sums, np.uint64)


def tile(item: np.ndarray, doc: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(place in item, place in document, words) of the tiles, longest first; of equals the
    one that comes first in the item, then in the document.

    Passages are sought by the hashes of windows whose length falls from that of the item
    to ``least``; each match is extended as far as both sides agree and are unmarked.
    """
    tiles, free_item, free_doc = [], np.ones(len(item), bool), np.ones(len(doc), bool)
    sums_item, sums_doc = _rolling(item), _rolling(doc)
    length = max(min(len(item), len(doc)), least)
    while length:
        matches = _matches(item, doc, free_item, free_doc, sums_item, sums_doc, length)
        heapify(matches)
        while matches:
            n, i, d = heappop(matches)
            free = free_item[i:i - n] & free_doc[d:d - n]
            if free.all():
                free_item[i:i - n] = free_doc[d:d - n] = False
                tiles.append((i, d, -n))
                continue
            # What a longer match has left of this one waits for its turn by its new length.
            edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= length:
                    heappush(matches, (a - b, i + a, d + a))
        length = max(length // 2, least) if length > least else 0
    return tiles


def _matches(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray,
             sums_item: np.ndarray, sums_doc: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(-words, place in item, place in document) of all unmarked matches of at least
    ``length`` words that can't be extended."""
    power, places, matches = np.uint64(pow(_BASE, length, 1 << 64)), {}, []
    for sums, free, side in ((sums_item, free_item, 0), (sums_doc, free_doc, 1)):
        taken = np.concatenate(([0], np.cumsum(~free)))
        whole = np.flatnonzero(taken[length:] == taken[:-length]) if len(free) >= length else np.zeros(0, int)
        for key, place in zip((sums[whole + length] - sums[whole] * power).tolist(), whole.tolist()):
            if side == 0:
                places.setdefault(key, ([], []))[0].append(place)
            elif key in places:
                places[key][1].append(place)
    for own, others in places.values():
        for i in own:
            for d in others:
                if i and d and free_item[i - 1] and free_doc[d - 1] and item[i - 1] == doc[d - 1]:
                    continue  # part of the match that begins a word earlier
                n = length
                while i + n < len(item) and d + n < len(doc) and free_item[i + n] and free_doc[d + n] and item[i + n] == doc[d + n]:
                    n += 1
                matches.append((-n, i, d))
    return matches


class _Seeds:
    """Items by the hashes of ``length`` words in a row."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray):
        self.length, seeds = length, _windows(words, length)
        item = np.searchsorted(starts, np.arange(len(seeds)), "right") - 1
        inside = items[item] & (np.arange(len(seeds)) + length <= starts[item + 1])
        seeds, item = seeds[inside], item[inside]
        order = np.lexsort((item, seeds))
        self.seeds, self.items = seeds[order], item[order]
        self.seen = np.zeros(1 << 22, bool)  # rules most of a document's seeds out with one look
        self.seen[self.seeds >> np.uint64(42)] = True

    def pairs(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join the documents' seeds with the items that have them: (document, item, place)."""
        seeds = _windows(words, self.length)
        some = np.flatnonzero(self.seen[seeds >> np.uint64(42)])
        low, high = (np.searchsorted(self.seeds, seeds[some], side) for side in ("left", "right"))
        count = high - low
        place = np.repeat(some, count)
        item = self.items[np.arange(len(place)) + np.repeat(low - np.cumsum(count) + count, count)]
        doc = np.searchsorted(starts, place, "right") - 1
        inside = place + self.length <= starts[doc + 1]
        return doc[inside], item[inside], place[inside]


class _Index:
    """The items of one block by their seeds; those of a short item are as long as it is."""

    def __init__(self, items: pa.Table):
        self.names = items["item_id"].combine_chunks()
        self.words, self.starts = word_hashes(items["text"].combine_chunks())
        sizes = np.diff(self.starts)
        self.least = np.minimum(sizes, LEAST_WORDS)
        self.seeds = [_Seeds(n, self.words, self.starts, self.least == n) for n in range(2, LEAST_WORDS + 1) if (self.least == n).any()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *,
                            least_coverage: float = LEAST_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold most of an item of ``benchmark``
    (item_id, text): one row per document and item, with the share of the item's words in
    common passages, their number and the passages by word positions.

    Every task gets the benchmark's seeds and words, ``block_chars`` of text at a time; a
    larger benchmark is compared in several passes, so what is sent doesn't grow with it.
    Items of fewer words than the shortest passage are found where they stand as a whole,
    except single words, which say nothing by themselves.  Every character of a script
    without spaces counts as a word.  Null and empty texts match nothing.  Repeated documents are compared each time, repeated items once; other columns
    are ignored.
    """
    items = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        index = _Index(items.where(F.col("block") == block).select("item_id", "text").toArrow())
        passed = _compare(docs, index, benchmark.schema["item_id"].dataType.simpleString(), least_coverage)
        found = passed if found is None else found.unionByName(passed)
    return found


def _compare(docs: DataFrame, index: _Index, item_kind: str, least_coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in in_slices(batches):
            words, starts = word_hashes(batch.column(1))
            pairs = [seeds.pairs(words, starts) for seeds in index.seeds]
            doc, item, place = (np.concatenate(part) for part in zip(*pairs)) if pairs else np.zeros((3, 0), int)
            order = np.lexsort((place, item, doc))
            place, item, doc = place[order], item[order], doc[order]
            edges = np.flatnonzero(np.diff(doc, prepend=-1, append=-1) | np.diff(item, prepend=-1, append=-1))
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                own = index.words[index.starts[item[a]]:index.starts[item[a] + 1]]
                least = int(index.least[item[a]])
                if (b - a) * least < least_coverage * len(own):
                    continue  # even without overlap, so few seeds can't cover enough
                # Only words in seeds of both can be in a passage of both.
                at = np.unique(place[a:b, None] + np.arange(least))
                gaps = np.flatnonzero(np.diff(at) > 1) + 1
                at, common = np.insert(at, gaps, -1), np.insert(words[at], gaps, 0)
                tiles = tile(own, common, least)
                matched = sum(n for _, _, n in tiles)
                if matched >= least_coverage * len(own):
                    rows.append((int(doc[a]), int(item[a]), matched / len(own), matched,
                                 [{"item_word": i, "doc_word": int(at[d] - starts[doc[a]]), "words": n}
                                  for i, d, n in sorted(tiles)]))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), index.names.take(pa.array(columns[1], pa.int64())),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int32()), pa.array(columns[4], _TILES)],
                titles)

    schema = FOUND.format(doc=docs.schema["doc_id"].dataType.simpleString(), item=item_kind)
    titles = ["doc_id", "item_id", "coverage", "matched_words", "tiles"]
    return docs.mapInArrow(compare, schema)


_TILES = pa.list_(pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]))
