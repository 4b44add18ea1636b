import hashlib
import random
from itertools import product

import numpy as np
import pytest

from indicata.llm import sketches
from indicata.llm.decontamination import find_benchmark_passages, tile
from indicata.llm.language import PieceModel, _codes, _Lattice, _running_hash, fit_languages, identify_language
from indicata.llm.sketches import (compare_with_edits, containment, distinct_shingles, edited, from_bytes, merge,
                                   merge_sketches, resemblance, sketch_documents, sketch_texts, to_bytes)


def words(seed, n, prefix="w", vocabulary=5000):
    r = random.Random(seed)
    return " ".join(f"{prefix}{r.randrange(vocabulary)}" for _ in range(n))


# --- language -----------------------------------------------------------------------

def test_word_chance_sums_all_segmentations():
    pieces = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.15, "aba": 0.05}
    hashes = np.array([_running_hash(_codes(p)[None])[0, -1] for p in pieces], np.uint64)
    order = np.argsort(hashes)
    model = PieceModel(hashes[order], 3, ["x"], np.array(list(pieces.values()))[order, None])
    expected = 0.0
    for cuts in product((0, 1), repeat=4):
        parts, chance = "".join(c + "|" * cut for c, cut in zip("ababa", (*cuts, 0))).split("|"), 1.0
        for part in parts:
            chance *= pieces.get(part, 0.0)
        expected += chance
    assert np.exp(_Lattice(model).log_chances(["b", "ababa"])[1, 0]) == pytest.approx(expected)
    counts = _Lattice(model).expected_counts(["ababa"], np.array([2.0]))
    lengths = np.array([len(p) for p in pieces])[order]
    assert (counts * lengths).sum() == pytest.approx(10)  # each letter lies in one piece


@pytest.mark.parametrize("letters, size", [("abx", 100_000), ("水在标准大气压下的沸点是多少", 60), ("ab", 33)])
def test_long_runs_count_as_a_whole(letters, size):
    """Against a forward pass in logarithms."""
    draw = random.Random(size)
    pieces = sorted({"".join(draw.choices(letters, k=draw.randrange(1, 5))) for _ in range(40)} | {letters[0]})
    hashes = np.array([_running_hash(_codes(p)[None])[0, -1] for p in pieces], np.uint64)
    order, chances = np.argsort(hashes), np.random.default_rng(size).random((len(pieces), 3)) ** [1, 3, 9]
    model = PieceModel(hashes[order], max(map(len, pieces)), ["x", "y", "z"], chances[order])
    run, logs = "".join(draw.choices(letters, k=size)), [np.zeros(3)]
    known = {p: np.log(c) for p, c in zip(pieces, chances)}
    for end in range(1, size + 1):
        ways = [logs[end - n] + known[run[end - n:end]] for n in range(1, min(end, model.longest) + 1) if run[end - n:end] in known]
        if run[end - 1] not in known:
            ways.append(logs[end - 1] + np.log(1e-7))
        logs.append(np.logaddexp.reduce(ways))
    assert _Lattice(model).log_chances(["b", run])[1] == pytest.approx(logs[-1], rel=1e-9)


def test_languages_of_held_out_and_odd_texts(documents, spark):
    samples = {"en": "the house was there and they said that we should have been with them when it".split(),
               "de": "das haus war dort und sie haben gesagt dass wir mit ihnen sein sollten als es".split()}
    r = random.Random(4)
    docs = None
    for n, (lang, vocabulary) in enumerate(samples.items()):
        some = documents([(100 * n + i, " ".join(r.choices(vocabulary, k=30))) for i in range(60)], lang)
        docs = some if docs is None else docs.unionByName(some)
    docs = docs.unionByName(documents([(900, "unlabelled")], None))
    model = fit_languages(docs)
    assert model.languages == ["de", "en"]
    odd = [(1, "they said WE should!"), (2, "wir haben das gesagt"), (3, None), (4, " 12 -- \n"), (5, ""), (5, ""),
           (5, "\u0301 \u0301\u0302 1\u0301"), (6, "they said " + "x" * 100_000)]
    found = sorted((i, lang, 0 <= score <= 1) for i, lang, score in identify_language(documents(odd), model).collect())
    assert [lang for _, lang, _ in found[:7]] == ["en", "de", *["und"] * 5] and all(ok for *_, ok in found)
    assert fit_languages(documents([])).languages == []
    assert {r.lang_pred for r in identify_language(documents(odd), fit_languages(documents([]))).collect()} == {"und"}


# --- decontamination ----------------------------------------------------------------

def longest_first(item, doc, least):
    """Mark the longest common run of unmarked words until none is long enough."""
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []
    while True:
        best = (1 - least, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and free_item[i + n] and free_doc[d + n]):
                    n += 1
                best = min(best, (-n, i, d))
        n, i, d = -best[0], *best[1:]
        if n < least:
            return tiles
        free_item[i:i + n], free_doc[d:d + n] = [False] * n, [False] * n
        tiles.append((i, d, n))


def test_tiles_equal_a_search_over_all():
    draw = np.random.default_rng(4)
    for _ in range(400):
        item, doc = (draw.integers(0, draw.integers(1, 4), draw.integers(0, 30)).astype(np.uint64) for _ in range(2))
        least = int(draw.integers(2, 6))
        assert tile(item, doc, least) == longest_first(item.tolist(), doc.tolist(), least)


def test_short_items_and_scripts_without_spaces(spark, documents):
    """The questions are made up."""
    items = [(1, "What is photosynthesis?"), (2, "水在标准大气压下的沸点是多少摄氏度？请选择答案。"), (3, "Yes"), (4, "それは何ですか"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id short, text string")
    rows = [(1, "He asked: what is PHOTOSYNTHESIS? Yes."), (2, "题目：水在标准大气压下的沸点是多少摄氏度？ 请选择答案。"), (3, "What is yes? Photosynthesis is."),
            (4, "水在哪里？多少摄氏度？是的。"), (5, "a b " * 400_000 + "what is photosynthesis"), (6, "では、それは何ですか。")]
    found = find_benchmark_passages(documents(rows), benchmark)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (5, 1, 1.0), (6, 4, 1.0)]


def test_tiles_cover_reordered_passages():
    item = np.arange(1, 31, dtype=np.uint64)
    doc = np.concatenate((item[20:], [99], item[:10], [98], item[10:14], [97], item[5:9])).astype(np.uint64)
    assert sorted(tile(item, doc)) == [(0, 11, 10), (20, 0, 10)]
    assert tile(item[:4], item[:4]) == [] and tile(item, np.zeros(0, np.uint64)) == []
    assert sum(n for *_, n in tile(np.full(12, 7, np.uint64), np.full(9, 7, np.uint64))) == 9


def test_leaks_in_any_order_are_found_and_clean_documents_left(documents, spark):
    item = words(1, 40).split()
    rows = [(1, words(2, 300) + " " + " ".join(item).upper() + ". " + words(3, 50)),
            (2, " ".join(item[20:]) + " " + words(4, 30) + ", " + "  ".join(item[:20])),
            (3, words(5, 500)), (4, " ".join(item[:20])), (5, None), (6, ""), (7, " ".join(item)), (7, " ".join(item))]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short"), (13, words(9, 60))],
                                      "item_id long, text string")
    for block_chars in (1 << 20, 100):
        found = find_benchmark_passages(documents(rows), benchmark, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(i, 10, 1.0) for i in (1, 2, 7, 7)]
    assert [t.asDict() for r in found if r.doc_id == 2 for t in r.tiles] == [
        {"item_word": 0, "doc_word": 50, "words": 20}, {"item_word": 20, "doc_word": 0, "words": 20}]
    assert find_benchmark_passages(documents(rows), benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(documents([]), benchmark).count() == 0


# --- sketches -----------------------------------------------------------------------

def shingles(text):
    padded = "\0" * 11 + text
    return {padded[i:i + 12] for i in range(len(text))}


def test_estimates_are_close_to_exact_values():
    one, other = words(1, 4000), words(1, 4000)[:9000] + words(2, 2500)
    a, b = sketch_texts([one, other], 1024)
    x, y = shingles(one), shingles(other)
    assert resemblance(a, b, 1024) == pytest.approx(len(x & y) / len(x | y), abs=0.06)
    assert containment(a, b, 1024) == pytest.approx(len(x & y) / len(x), abs=0.1)
    assert distinct_shingles(a, 1024) == pytest.approx(len(x), rel=0.12)
    short = sketch_texts(["short", "", "𝒳"])
    assert distinct_shingles(short[0]) == 5 and len(short[1]) == 0 and resemblance(short[1], short[1]) == 1.0


def test_sketches_merge_and_pack(documents, monkeypatch):
    a, b = sketch_texts([words(1, 500), words(2, 500)])
    assert np.array_equal(from_bytes(to_bytes(a)), a)
    long = words(3, 3000)
    whole = sketch_texts([long, "next"])
    monkeypatch.setattr(sketches, "_PART", 1000)  # now it is sketched in parts
    assert all(map(np.array_equal, sketch_texts([long, "next"]), whole))
    rows = [(1, words(1, 500)), (2, words(2, 500)), (3, None)]
    merged = merge_sketches(sketch_documents(documents(rows)).selectExpr("'all' AS source", "sketch"), "source").collect()
    assert np.array_equal(from_bytes(bytes(merged[0].sketch)), merge(a, b))


def test_each_document_is_held_against_the_next(documents):
    r = random.Random(6)
    rows = {i: words(i, r.randrange(0, 40)) + "𝒳é" * r.randrange(2) for i in r.sample(range(10_000), 97)}
    order = sorted(rows, reverse=True)
    for parts in (1, 5):
        found = {x.doc_id: x for x in compare_with_edits(documents(list(rows.items())), parts).collect()}
        assert len(found) == 97
        for own, following in zip(order, order[1:] + order[:1]):
            expected = edited(rows[own], rows[following])
            assert found[own].n_chars == len(rows[own])
            assert found[own].edited_sha256 == hashlib.sha256(expected.encode()).hexdigest()
            assert bytes(found[own].edited_sketch) == to_bytes(sketch_texts([expected])[0])
    odd = compare_with_edits(documents([(1, None), (1, None), (None, "x"), (2, "")]), 3).collect()
    assert len(odd) == 4 and compare_with_edits(documents([]), 3).count() == 0
