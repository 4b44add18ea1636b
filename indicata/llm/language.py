"""Language identification with unigram models of word pieces.

Each language gives every piece of one public vocabulary a probability.  A word can be
put together from pieces in many ways; its probability in a language is the sum over all
of them, and the same sum, taken backwards as well, tells in training how often each
piece is to be expected.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
#: Labelled documents drawn per language to learn from, on average.
TRAINING_DOCUMENTS = 1000
ROUNDS = 4
#: Longer runs of letters are scored one by one.
LONG_RUN = 32

_START = "▁"  # opens a word, in the vocabulary's own notation
_BASE = 0x9E3779B97F4A7C15
#: Chance that a word of a document is in another language, as in a quotation.
FOREIGN_WORDS = 0.2
_UNKNOWN = 1e-7  # probability of a letter that the vocabulary lacks, in any language
_SMOOTHING = 0.1
_ROWS = 1 << 14


def vocabulary_path(folder: str | None = None) -> str:
    """The default piece model; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def letter_pieces(path: str) -> list[str]:
    """The lower-case pieces of a sentencepiece model that have only letters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(_START).isalpha() or p == _START)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _running_hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes, down the second axis, from the empty one on."""
    hashes = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for t in range(codes.shape[1]):
        hashes[:, t + 1] = hashes[:, t] * np.uint64(_BASE) + codes[:, t]
    return hashes


_FOUND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class PieceModel(NamedTuple):
    """``chances`` has a row per piece hash (ascending) and a column per language."""

    hashes: np.ndarray
    longest: int
    languages: list[str]
    chances: np.ndarray


class _Lattice:
    """All ways to put a set of words together from pieces."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.seen = np.zeros(1 << 20, bool)  # rules most strings out with one look
        self.seen[self._slot(model.hashes)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)

    def steps(self, words: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The words' lengths and, by end, every (end, length, words, pieces) that fits.
        Words must be in falling order of length.  Piece -1 is an unknown letter."""
        lengths = np.array([len(word) for word in words])
        flat = _codes("".join(words))
        starts = np.cumsum(lengths) - lengths
        at = np.minimum(starts[:, None] + np.arange(lengths[0]), len(flat) - 1)
        hashes, found, known = _running_hash(flat[at]), [], self.model.hashes
        for end in range(1, lengths[0] + 1):
            rows = int(np.searchsorted(-lengths, -end, "right"))
            for length in range(1, min(end, self.model.longest) + 1):
                keys = hashes[:rows, end] - hashes[:rows, end - length] * np.uint64(pow(_BASE, length, 1 << 64))
                some = np.flatnonzero(self.seen[self._slot(keys)])
                piece = np.minimum(np.searchsorted(known, keys[some]), len(known) - 1)
                fits = known[piece] == keys[some]
                some, piece = some[fits], piece[fits]
                if length == 1 and len(some) < rows:
                    every = np.full(rows, -1)
                    every[some] = piece
                    some, piece = np.arange(rows), every
                if len(some):
                    found.append((end, length, some, piece))
        return lengths, found

    @cached_property
    def chances(self) -> np.ndarray:
        """With the unknown letter's at the end, where index -1 finds it."""
        return np.vstack((self.model.chances, np.full(self.model.chances.shape[1], _UNKNOWN)))

    def forward(self, words: list[str]):
        lengths, steps = self.steps(words)
        sums = np.zeros((lengths[0] + 1, len(words), self.chances.shape[1]))
        sums[0] = 1.0
        for end, length, rows, piece in steps:
            sums[end, rows] += sums[end - length, rows] * self.chances[piece]
        return lengths, steps, sums, sums[lengths, np.arange(len(words))]

    def log_chances(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in each language."""
        lengths = np.array([len(word) for word in words])
        order, long = np.argsort(-lengths, kind="stable"), int((lengths > LONG_RUN).sum())
        out = np.zeros((len(words), self.chances.shape[1]))
        for i in order[:long]:
            out[i] = self.log_chances_of_long(words[i])
        order = order[long:]
        for part in np.split(order, range(_ROWS, len(order), _ROWS)):
            if len(part):
                out[part] = np.log(self.forward([words[i] for i in part])[3])
        return out

    def log_chances_of_long(self, word: str) -> np.ndarray:
        """The same for one word of any length.  Sums that get too small for a number are
        scaled up, for each language by itself."""
        hashes, known = _running_hash(_codes(word)[None])[0], self.model.hashes
        fits = [[] for _ in word]
        for length in range(1, min(len(word), self.model.longest) + 1):
            keys = hashes[length:] - hashes[:-length] * np.uint64(pow(_BASE, length, 1 << 64))
            some = np.flatnonzero(self.seen[self._slot(keys)])
            piece = np.minimum(np.searchsorted(known, keys[some]), len(known) - 1)
            real = known[piece] == keys[some]
            for start, found in zip(some[real].tolist(), piece[real].tolist()):
                fits[start + length - 1].append((length, found))
            if length == 1:
                for at in np.setdiff1d(np.arange(len(word)), some[real], assume_unique=True).tolist():
                    fits[at].append((1, -1))
        before = np.zeros((self.model.longest, self.chances.shape[1]))  # by end, modulo the longest piece
        before[-1], logs = 1.0, np.zeros(self.chances.shape[1])
        for end, pieces in enumerate(fits):
            total = sum(before[(end - length) % len(before)] * self.chances[piece] for length, piece in pieces)
            before[end % len(before)] = total
            if total.min(initial=1.0) < 1e-100:
                scale = before.max(axis=0)
                before /= scale
                logs += np.log(scale)
        return logs + np.log(before[(len(word) - 1) % len(before)])

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is to be expected in the words, for the first language."""
        counts = np.zeros(len(self.chances))
        order = np.argsort([-len(word) for word in words], kind="stable")
        for part in np.split(order, range(_ROWS, len(order), _ROWS)):
            if not len(part):
                continue
            lengths, steps, sums, total = self.forward([words[i] for i in part])
            after = np.zeros(sums.shape[:2])
            after[lengths, np.arange(len(part))] = times[part] / total[:, 0]
            for end, length, rows, piece in reversed(steps):
                through = after[end, rows] * self.chances[piece, 0]
                np.add.at(counts, piece, through * sums[end - length, rows, 0])
                after[end - length, rows] += through
        return counts[:-1]


def _letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Text and word of every word, word and run of every run of letters in the different
    words, and the different runs.  A run begins with a letter; marks may follow."""
    words = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\pL\pM]+", " ")
    bare = pc.replace_substring_regex(bare, r"(^| )\pM+", r"\1")
    runs = pc.split_pattern(pc.utf8_trim_whitespace(bare), " ")
    word = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    run = runs.flatten().dictionary_encode()
    return text, coded.indices.to_numpy(), word, run.indices.to_numpy(), run.dictionary.to_pylist()


def fit_languages(labelled: DataFrame, *, vocabulary: str | None = None,
                  documents: int = TRAINING_DOCUMENTS) -> PieceModel:
    """Learn from ``labelled`` (text, lang); rows with a null in either are left out.

    About ``documents`` texts are drawn per language, at random by a fixed seed.  Their
    words are counted in Spark, and each language is fitted in a task of its own to its
    word counts; very long words are learnt in stretches.  Only piece probabilities reach the driver.
    """
    pieces = letter_pieces(vocabulary or vocabulary_path())
    lengths = [len(piece) for piece in pieces]
    hashes = np.array([_running_hash(_codes(piece)[None])[0, -1] for piece in pieces], np.uint64)
    order = np.argsort(hashes)
    start = PieceModel(hashes[order], max(lengths), [""], np.full((len(pieces), 1), 1 / len(pieces)))

    labelled = labelled.select("lang", "text").dropna()
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    drawn = labelled.sampleBy("lang", {lang: min(1.0, documents / n) for lang, n in sizes.items()}, seed=7)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for lang in pc.unique(batch.column(0)):
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                _, word_of, word, run, runs = _letter_runs(texts)
                times = np.bincount(run, np.bincount(word_of, minlength=word.max(initial=-1) + 1)[word], len(runs))
                parts = [(run[i:i + LONG_RUN - 1], n) for run, n in zip(runs, times.tolist()) for i in range(0, len(run), LONG_RUN - 1)]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(parts), pa.string()),
                                                  pa.array([part for part, _ in parts], pa.string()),
                                                  pa.array([int(n) for _, n in parts], pa.int64())], ["lang", "word", "times"])

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        words, times, model = [_START + w for w in counts.word], counts.times.to_numpy(float), start
        for _ in range(ROUNDS):
            expected = _Lattice(model).expected_counts(words, times) + _SMOOTHING
            model = model._replace(chances=(expected / expected.sum())[:, None])
        return pd.DataFrame({"lang": [counts.lang.iloc[0]], "chances": [model.chances[:, 0].tolist()]})

    counted = (drawn.mapInArrow(count_words, "lang string, word string, times long")
               .groupBy("lang", "word").agg(F.sum("times").alias("times")))
    fitted = sorted(counted.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect())
    chances = np.array([row.chances for row in fitted]).T if fitted else np.zeros((len(pieces), 0))
    return start._replace(languages=[row.lang for row in fitted], chances=chances)


def _with_foreign_words(logs: np.ndarray) -> np.ndarray:
    """Log-probabilities of words in documents of each language, where some words are in
    any other.  So one word can only say so much against a language."""
    best = logs.max(axis=1, keepdims=True)
    chances = np.exp(logs - best)
    return best + np.log((1 - FOREIGN_WORDS) * chances + FOREIGN_WORDS * chances.mean(axis=1, keepdims=True))


def language_column(spark: SparkSession, model: PieceModel, text: Column) -> Column:
    """The language of ``text`` as a struct of ``lang_pred`` and ``score``.

    The score is the probability of the predicted language if all are equally likely
    beforehand.  A text that is null or has no letters, and every text if the model has no
    language, is ``und`` with score 0.  Ties go to the first language by name.
    """
    languages = pa.array([*model.languages, UNDETERMINED])
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _Lattice(shared.value)
        for texts in parts:
            slices = in_slices([pa.RecordBatch.from_arrays([texts], ["text"])], text=0)
            yield pa.concat_arrays([judge(lattice, part.column(0)) for part in slices] or [pa.array([], _FOUND)])

    def judge(lattice: _Lattice, texts: pa.Array) -> pa.Array:
        text, word_of, word, run, runs = _letter_runs(texts.fill_null(""))
        kept = np.array([bool(r) for r in runs], bool)
        logs = np.zeros((len(runs), len(languages) - 1))
        if kept.any() and logs.shape[1]:
            logs[kept] = _with_foreign_words(lattice.log_chances([_START + r for r in runs if r]))
        words = word.max(initial=-1) + 1
        sums = np.zeros((len(texts), len(languages) - 1))
        for k in range(sums.shape[1]):
            sums[:, k] = np.bincount(text, np.bincount(word, logs[run, k], words)[word_of], len(texts))
        letters = np.bincount(text, (np.bincount(word, kept[run], words) > 0)[word_of], len(texts)) > 0
        best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        if sums.shape[1]:
            best[letters] = sums[letters].argmax(axis=1)
            score[letters] = 1 / np.exp(sums[letters] - sums[letters].max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([languages.take(pa.array(best)), pa.array(score)], fields=list(_FOUND))

    return predict(text.cast("string"))


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, lang_pred, score), a row per row."""
    found = language_column(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
