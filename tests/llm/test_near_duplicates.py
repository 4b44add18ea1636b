import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.llm.components import connected_components
from indicata.llm.simhash import fingerprint, fingerprint_links, near_duplicates, tile_links


def groups(values, radius):
    """Smallest value reachable from each, by comparing all pairs."""
    top = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in top:
            for b in top:
                if bin(a ^ b).count("1") <= radius and top[b] < top[a]:
                    top[a], changed = top[b], True
    return top


def clustered(seed, clusters=12, size=8):
    r = random.Random(seed)
    out = set()
    for _ in range(clusters):
        value = r.getrandbits(64)
        for _ in range(size):
            value ^= 1 << r.randrange(64) | 1 << r.randrange(64)
            out.add(value)
    return sorted(out)


def test_fingerprint_counts_bits_over_all_shingles():
    text = "One two\tTHREE four\x0bone two three É"
    words = ["one", "two", "three", "four", "one", "two", "three", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 6)
    assert fingerprint(text) % (1 << 64) == expected
    assert fingerprint("Two  words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def union(links, values):
    top = {v: v for v in values}

    def find(v):
        return v if top[v] == v else find(top[v])

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {v: find(v) for v in values}


@given(st.integers(0, 10_000), st.integers(0, 4))
@settings(max_examples=30, deadline=None)
def test_tile_links_connect_what_all_pairs_do(seed, radius):
    values = clustered(seed)
    a, b = tile_links(np.array(values, np.uint64), radius)
    assert union(zip(a.tolist(), b.tolist()), values) == groups(values, radius)


def test_links_survive_the_cutting_of_crowded_cells(spark):
    r = random.Random(5)  # all share their upper half, so that some cells hold every value
    values = sorted({(7 << 32) | r.getrandbits(9) << 3 for _ in range(300)} | {v >> 1 for v in clustered(1)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (4096, 40):
        links = [tuple(x) for x in fingerprint_links(prints, 2, most_in_cell=most).collect()]
        assert union(links, values) == groups(values, 2)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(100, 140)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in [*range(100, 140), 500]}}
    assert connected_components(links.limit(0)).count() == 0


def test_groups_with_nulls_copies_and_repeated_rows(documents):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(9, long), (4, long.upper()), (6, "something else"), (6, "something else"), (2, None), (3, ""), (None, long)]
    found = near_duplicates(documents(rows).withColumnRenamed("source", "fingerprint")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 4), (2, 2), (3, 2), (4, 4), (6, 6), (6, 6), (9, 4)]
    assert near_duplicates(documents([])).count() == 0
