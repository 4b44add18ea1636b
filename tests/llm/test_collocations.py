"""Phrases against plain counting, and filters against plain sums."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from indicata.llm import quotient_filter as qf
from indicata.llm.bit_table import bit_table
from indicata.llm.collocations import _count_phrases, _packed, collocations


@pytest.mark.parametrize("size", [2, 3, 4])
@pytest.mark.parametrize("bits", [16, 18, 32])
def test_filters_lose_nothing(size, bits):
    draw = np.random.default_rng(size * bits)
    words = draw.integers(0, 1 << bits, (3000, size), dtype=np.uint64)[draw.integers(0, 3000, 9000)]
    left, right = qf.scramble(words, bits)
    assert (qf.unscramble(left, right, size, bits) == words).all()
    half, shard_bits, found = size * bits // 2, 3, Counter()
    for shard in range(1 << shard_bits):
        parts = []
        for rows in np.array_split(np.arange(9000), 4):
            rows = rows[left[rows] >> np.uint64(half - shard_bits) == shard]
            packed = qf.pack(qf.count(left[rows], right[rows], None, half), half, shard_bits)
            parts.append(qf.unpack(packed, half, shard, shard_bits))
        merged = qf.merge(parts, half)
        found.update(dict(zip(map(tuple, qf.unscramble(merged.left, merged.right, size, bits).tolist()), merged.times.tolist())))
    assert found == Counter(map(tuple, words.tolist()))


def plain(rows, least, best):
    """By counting every phrase of up to four words in one process."""
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for lang in total:
        found = []
        for (of, *words), a in kept.items():
            inside = any(p[0] == of == lang and len(p) - 1 > len(words) and 100 * b >= 80 * a and
                         any(list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p, b in kept.items())
            if of == lang and not inside:
                cuts = [(counts[of, *words[:k]], counts[of, *words[k:]], k) for k in range(1, len(words))]
                score, _, l, r = min((2000000 * a // (l + r), k, l, r) for l, r, k in cuts)
                found.append((-score, -a, " ".join(words).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


def test_equals_plain_counting(spark):
    draw, rows = random.Random(11), []
    for i in range(400):
        words = draw.choices(["The", "a", "É", "New", "york", "\x1f", "ne w", "x" * 50, *map(str, range(9))], k=draw.randrange(40))
        words += draw.choice([["new", "York", "Stock", "exchange"], ["of", "the"], ["of\tthe", "year"], []]) * draw.randrange(3)
        text = "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " \r\n"]) for w in words)
        rows.append((i, text, draw.choice(["en", "de", None, "und"])))
    rows += [(1, None, "fr"), (2, "", None), (3, "long run " * 30_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as words", "2 as times")
    for least, best in ((30, 2000), (5, 40)):
        found = collocations(docs, least_count=least, best=best)
        assert sorted(map(tuple, found.collect())) == sorted(plain(rows, least, best))


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")).isEmpty()
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).isEmpty()


def test_longer_phrases_need_both_shorter_ones(spark):
    """All pairs in 9 2 3 4 are frequent, but 9 2 3 isn't."""
    numbers = np.array([1, 2, 3, 4, 0, 1, 2, 3, 4, 0, 9, 2, 3, 4, 0, 9, 2, 0], np.uint32)
    slices = spark.createDataFrame([(len(numbers), _packed(numbers)), (1, _packed(numbers[4:5]))], "size long, numbers binary")
    three = _count_phrases(slices, 3, bits=16, shard_bits=4, least_count=2)
    assert sorted((r.phrase, r.times) for r in three.collect()) == [([1, 2, 3], 2), ([2, 3, 4], 3)]
    four = _count_phrases(slices, 4, 16, 4, 1, bit_table(three.select("mark")))
    assert [(r.phrase, r.times) for r in four.collect()] == [([1, 2, 3, 4], 2)]


def test_ties_at_the_end_go_by_their_bytes(spark):
    docs = spark.createDataFrame([(i, "x y. p q. a b", "en") for i in range(3)] + [(4, "", "de")], "doc_id long, text string, lang string")
    found = collocations(docs, least_count=3, best=2)
    assert sorted((r.rank, r.phrase, r.n) for r in found.collect()) == [(1, "a b", 18), (2, "p q", 18)]
    # Only the phrases found are taken apart to be spelled, not the words of all texts again.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate") == 1
