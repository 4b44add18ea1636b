"""Find phrases whose words belong together, from exact counts of all phrases.

Texts become slices of word numbers.  Each slice counts its phrases in counting quotient
filters, one for every shard of the scrambled phrases, and the filters of a shard are
merged.  Only words that are frequent enough get a number, and longer phrases are counted
only where both phrases of one word less in them may be frequent, which loses no frequent one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm import quotient_filter as qf
from indicata.llm.batches import in_slices
from indicata.llm.bit_table import bit_table, may_hold
from indicata.llm.durable import durable, sent_if_few

LEAST_COUNT = 30
MOST_WORDS = 4
#: A phrase is part of a longer one that occurs at least this share of the times, in percent.
PART_PERCENT = 80
BEST = 2000
#: Different phrases to expect in a shard, about.
SHARD_PHRASES = 1 << 20

_WORD_PARTS = 256
_BREAK = "\n"


def _word_places(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words one after the other by their place in the list of different words, from 1
    on, with 0 where a piece of text ends; that list; and how often each occurs."""
    pieces = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.large_string())), r"[.,;:!?\n-\r]", f" {_BREAK} ")
    words = pc.split_pattern_regex(pc.binary_join_element_wise(pieces, *(pa.scalar(x, pa.large_string()) for x in (_BREAK, " "))), "[ \t]+").flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    is_word = pc.not_equal(coded.dictionary, _BREAK).to_numpy(zero_copy_only=False)
    place = np.cumsum(is_word) * is_word
    places = place[coded.indices.to_numpy()].astype(np.uint32)
    return places, coded.dictionary.filter(pa.array(is_word)), np.bincount(places, minlength=is_word.sum() + 1)[1:]


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<u4").tobytes(), "zstd", asbytes=True)


def _slices(docs: DataFrame) -> DataFrame:
    """(slice, lang, size, places, words, times): texts of one language by word places.  The
    words are one string, divided by tabs."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for lang in pc.unique(batch.column(0)):
                places, words, times = _word_places(batch.column(1).filter(pc.equal(batch.column(0), lang)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()]), pa.array([len(places)], pa.int64()), pa.array([_packed(places)], pa.binary()),
                     pa.array(["\t".join(words.to_pylist())]), pa.array([times.tolist()], pa.list_(pa.int32()))],
                    ["lang", "size", "places", "words", "times"])

    sliced = docs.mapInArrow(encode, "lang string, size long, places binary, words string, times array<int>")
    return durable(sliced.withColumn("slice", F.monotonically_increasing_id()))


def _numbered(words: DataFrame) -> DataFrame:
    """Give every row a ``number`` from 1 on, with few gaps and no single task."""
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(_WORD_PARTS))
    row = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word"))
    return words.withColumn("part", part).withColumn("number", (row - 1) * _WORD_PARTS + F.col("part") + 1).drop("part")


def _translated(slices: DataFrame, words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(size, numbers): the slices by word numbers, 0 for rare words and ends of pieces."""
    known = (words.join(vocabulary.select("lang", "word", "number"), ["lang", "word"])
             .select("slice", "place", "number"))

    def translate(texts: pa.Table, numbers: pa.Table) -> pa.Table:
        sizes, packed = texts["size"].to_pylist(), texts["places"].to_pylist()
        out = []
        for size, data in zip(sizes, packed):
            places = np.frombuffer(pa.decompress(data, size * 4, "zstd"), "<u4")
            table = np.zeros(int(places.max(initial=0)) + 1, np.uint32)
            table[numbers["place"].to_numpy()] = numbers["number"].to_numpy()
            out.append(_packed(table[places]))
        return pa.table({"size": pa.array(sizes, pa.int64()), "numbers": pa.array(out, pa.binary())})

    return durable(slices.select(F.col("slice").alias("own"), "size", "places").groupBy("own").cogroup(known.groupBy("slice"))
                   .applyInArrow(translate, "size long, numbers binary"))


def _marks(words: list[np.ndarray]) -> np.ndarray:
    """A number for each phrase, given its first words, its second ones and so on, by which the
    table of frequent phrases knows it."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for numbers in words:
        mixed = (mixed ^ numbers) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(1)).astype(np.int64)


_FILTER = "shard int, quotient_bits int, runs binary, left_rest binary, right_rest binary, times binary"


def _count_phrases(slices: DataFrame, n: int, bits: int, shard_bits: int, least_count: int,
                   shorter: np.ndarray | None = None) -> DataFrame:
    """(phrase, times, mark) of the phrases of ``n`` words that occur often enough.  ``shorter``
    is the table of those of one word less; without it, all phrases of numbered words count."""
    shared = slices.sparkSession.sparkContext.broadcast(shorter)
    half = n * bits // 2

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, data in ((s, d) for b in batches for s, d in zip(b.column(0).to_pylist(), b.column(1))):
            numbers = np.frombuffer(pa.decompress(data.as_buffer(), size * 4, "zstd"), "<u4").astype(np.uint64)
            whole = np.ones(max(len(numbers) - n + 1, 0), bool)
            for i in range(n):
                whole &= numbers[i:i + len(whole)] != 0
            if shared.value is not None:
                parts = may_hold(shared.value, _marks([numbers[i:len(numbers) - n + 2 + i] for i in range(n - 1)]))
                whole &= parts[:-1] & parts[1:]
            at = np.flatnonzero(whole)
            counts = qf.count(*qf.scramble(np.stack([numbers[at + i] for i in range(n)], axis=1), bits), None, half)
            edges = np.searchsorted(counts.left >> np.uint64(half - shard_bits), np.arange((1 << shard_bits) + 1, dtype=np.uint64))
            rows = [(shard, *qf.pack(qf.Counts(*(part[a:b] for part in counts)), half, shard_bits))
                    for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            if rows:
                kinds = [pa.int32()] * 2 + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [name.split()[0] for name in _FILTER.split(", ")])

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        shard, columns = key[0].as_py(), [filters[i].to_pylist() for i in range(1, 6)]
        merged = qf.merge([qf.unpack(packed, half, shard, shard_bits) for packed in zip(*columns)], half)
        left, right, times = (part[merged.times >= least_count] for part in merged)
        words = qf.unscramble(left, right, n, bits)
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * n, pa.int32()), pa.array(words.ravel().astype(np.int64)))
        return pa.table({"phrase": phrases, "times": pa.array(times), "mark": pa.array(_marks([*words.T]))})

    filters = slices.select("size", "numbers").mapInArrow(fill, _FILTER)
    return durable(filters.groupBy("shard").applyInArrow(merge, "phrase array<long>, times long, mark long"))


def _scored(phrases: DataFrame, counts: DataFrame, part_percent: int) -> DataFrame:
    """(phrase, a, l, r, score) of the phrases that are no part of a longer one."""
    inside = F.expr("flatten(transform(sequence(2, size(phrase) - 1), n -> "
                    "transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")
    longer = (phrases.where(F.size("phrase") > 2).select(F.explode(inside).alias("phrase"), "times")
              .groupBy("phrase").agg(F.max("times").alias("longer")))
    alone = (phrases.join(longer, "phrase", "left")
             .where(F.coalesce(F.col("longer") * 100 < F.col("times") * part_percent, F.lit(True))))
    cuts = alone.select("phrase", F.col("times").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(phrase, 1, k)"), "rest": F.expr("slice(phrase, k + 1, size(phrase))")})
    cuts = (cuts.join(counts.select(F.col("phrase").alias("first"), F.col("times").alias("l")), "first")
            .join(counts.select(F.col("phrase").alias("rest"), F.col("times").alias("r")), "rest"))
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    return (cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, *, least_count: int = LEAST_COUNT, part_percent: int = PART_PERCENT,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words in each language of ``docs`` (text, lang):
    lang, rank, phrase, a, l, r, n, score.

    Words stand between spaces, tabs and ``.,;:!?`` or line ends, which no phrase crosses;
    A-Z count as lower case.  A phrase occurs ``a`` times, at least ``least_count``.  It is
    cut in two where that makes the score 2000000 a / (l + r), rounded down, the least; its
    parts occur ``l`` and ``r`` times.  ``n`` counts all words of the language.  Phrases
    within a longer one that occurs ``part_percent`` as often are left out.  Ties go to more
    frequent phrases and then by their bytes.

    A null text is empty, a null lang is ``und``, repeated rows count each time, and other
    columns are ignored.
    """
    slices = _slices(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    words = (slices.select("slice", "lang", F.posexplode(F.arrays_zip(F.split("words", "\t").alias("word"), "times")).alias("place", "w"))
             .select("slice", "lang", (F.col("place") + 1).alias("place"), "w.word", "w.times").where("times is not null"))
    in_slice = F.aggregate("times", F.lit(0).cast("long"), lambda total, x: total + x)
    totals = slices.groupBy("lang").agg(F.sum(in_slice).alias("n"))
    frequent = words.groupBy("lang", "word").agg(F.sum("times").alias("times")).where(F.col("times") >= least_count)
    vocabulary = sent_if_few(_numbered(frequent))
    last, size = vocabulary.agg(F.max("number")).first()[0] or 1, slices.agg(F.sum("size")).first()[0] or 1
    bits = max(16, last.bit_length() + last.bit_length() % 2)
    shard_bits = min(bits, max(4, (size // SHARD_PHRASES).bit_length()))

    numbers = _translated(slices, words, vocabulary)
    found = [_count_phrases(numbers, 2, bits, shard_bits, least_count)]
    for n in range(3, MOST_WORDS + 1):
        found.append(_count_phrases(numbers, n, bits, shard_bits, least_count, bit_table(found[-1].select("mark"))))
    phrases = reduce(DataFrame.unionByName, found).select("phrase", "times")
    counts = phrases.unionByName(vocabulary.select(F.array(F.col("number").cast("long")).alias("phrase"), "times"))

    # Only the best are spelled, with all that tie with the last of them.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = (_scored(phrases, sent_if_few(counts), part_percent).withColumn("number", F.col("phrase")[0])
              .join(vocabulary.select("number", "lang"), "number").drop("number"))
    leading = durable(scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= best).drop("rank"))
    spelled = (leading.select("phrase", F.posexplode("phrase").alias("place", "number")).join(vocabulary.select("number", "word"), "number")
               .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words")))
    named = leading.join(spelled, "phrase").withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
