"""Secrets in free text: known forms, and strings that are random by their statistics.

Assignments to names like ``password``, access keys and long hexadecimal strings are
findings wherever they stand.  Any other long unbroken string is put to a battery of
randomness tests in the encoding it seems to have.  One that passes them is reported if
ordinary writing would hardly look so random at that length, with the share of ordinary
strings among those reported held down over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices
from indicata.llm.durable import durable
from indicata.llm.spans import SPANS, Taken, in_order

KINDS = ("assign", "access", "hex", "random")
#: Expected share of ordinary strings among the random ones that are reported.
FALSE_DISCOVERIES = 0.01
#: A string is not random if one of the tests says so at this level.
REJECT_RANDOM = 0.001

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_UNBROKEN = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{20,}(?![\w+/-])")


class Encoding(NamedTuple):
    """``unevenness`` is how far ordinary writing is from using all symbols alike:
    the number of symbols times the chance that two of its symbols agree, less one."""

    symbols: str
    unevenness: float


_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Tried in this order; a number alone is no secret.
ENCODINGS = {
    "decimal": Encoding(_DIGITS, 0.0),
    "hex": Encoding(_DIGITS + "abcdef", 1.5),
    "upper_hex": Encoding(_DIGITS + "ABCDEF", 1.5),
    "lower": Encoding(_LOWER, 0.7),
    "upper": Encoding(_UPPER, 0.7),
    "base32": Encoding(_UPPER + "234567", 1.1),
    "base36": Encoding(_LOWER + _DIGITS, 1.3),
    "base64": Encoding(_UPPER + _LOWER + _DIGITS + "+/", 2.2),
    "base64url": Encoding(_UPPER + _LOWER + _DIGITS + "-_", 2.2),
}
_FITS = {name: re.compile(f"[{re.escape(e.symbols)}]+") for name, e in ENCODINGS.items()}


def encoding_of(string: str) -> str | None:
    """The first encoding that has all symbols of the string."""
    return next((name for name, fits in _FITS.items() if fits.fullmatch(string)), None)


def _above(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(string: str, encoding: str) -> tuple[float, float, float]:
    """P-values of three tests that the symbols are drawn at random: all symbols equally
    often (chi-squared), as many runs on either side of the middle symbol as there should
    be, and no correlation between neighbours."""
    symbols = ENCODINGS[encoding].symbols
    values = np.array([symbols.index(c) for c in string], float)
    n, k = len(values), len(symbols)
    chi = _chi_squared(values, k)
    uniform = _above(((chi / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1))))
    high = values >= k / 2
    runs = 1 + np.count_nonzero(high[1:] != high[:-1])
    even = math.erfc(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4) / math.sqrt(2))
    spread = values - (k - 1) / 2
    serial = float(spread[1:] @ spread[:-1]) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    return uniform, even, math.erfc(abs(serial) / math.sqrt(2))


def _chi_squared(values: np.ndarray, k: int) -> float:
    counts = np.bincount(values.astype(int), minlength=k)
    return float(((counts - len(values) / k) ** 2).sum() * k / len(values))


def chance_of_writing(string: str, encoding: str) -> float:
    """How likely ordinary writing of that length would use its symbols as evenly."""
    symbols, unevenness = ENCODINGS[encoding]
    k, excess = len(symbols), unevenness * len(string)
    chi = _chi_squared(np.array([symbols.index(c) for c in string]), k)
    return _above((k - 1 + excess - chi) / math.sqrt(2 * (k - 1) + 4 * excess))


def proposed_secrets(text: str) -> list[tuple[str, int, int, bool, float]]:
    """(kind, start, end, base, score) in order.  Base spans score 1; a random string's
    score is the chance that it is ordinary writing."""
    found = [("assign", *m.span(), True, 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), True, 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), True, 1.0) for m in _HEX.finditer(text)]
    taken = Taken((start, end) for _, start, end, _, _ in found)
    for m in _UNBROKEN.finditer(text):
        encoding = encoding_of(m[0])
        if encoding in (None, "decimal") or taken.meets(*m.span()):
            continue
        if min(randomness(m[0], encoding)) * 3 > REJECT_RANDOM:
            found.append(("random", *m.span(), False, max(chance_of_writing(m[0], encoding), 1e-300)))
    return in_order(found, KINDS)


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, spans): the secrets in each whole text.

    Random strings are held against all others of the corpus by the step-up rule of
    Benjamini and Hochberg.  Each chance is divided by a weight in proportion to the
    string's length, as longer strings tell more.  A null or empty text has no spans;
    repeated rows are searched each time; other columns are ignored.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [[dict(zip(("kind", "start", "end", "base", "score"), span))
                     for span in proposed_secrets(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _ROWS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = durable(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                    .mapInArrow(search, f"doc_id {kind}, spans {SPANS}"))
    tested = found.select(F.explode(F.filter("spans", lambda s: ~s.base)).alias("s")).select("s.*")
    number, mean_length = tested.agg(F.count("*"), F.avg(F.col("end") - F.col("start"))).first()
    cut = _step_up(tested, number, mean_length, false_discoveries) if number else 0.0

    def stays(span):
        return span.base | (_weighted(span.score, span.end - span.start, mean_length or 1.0) <= cut)

    return found.withColumn("spans", F.filter("spans", stays))


def _weighted(chance, length, mean_length: float):
    return chance * mean_length / length


#: Steps of the chance per power of two at which the share of false discoveries is taken.
_STEPS = 16


def _step_up(tested: DataFrame, number: int, mean_length: float, share: float) -> float:
    """The largest weighted chance at which the expected share of ordinary strings among
    those at or below it is within ``share``; read from counts per step, so only a few
    thousand numbers reach the driver whatever the corpus."""
    chance = _weighted(F.col("score"), F.col("end") - F.col("start"), mean_length)
    steps = (tested.groupBy(F.ceil(F.log2(chance) * _STEPS).alias("step")).count().orderBy("step").collect())
    cut, reported = 0.0, 0
    for step, count in steps:
        reported += count
        if number * 2.0 ** (step / _STEPS) <= share * reported:
            cut = 2.0 ** (step / _STEPS)
    return cut


_ROWS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("base", pa.bool_()), ("score", pa.float64())]))
