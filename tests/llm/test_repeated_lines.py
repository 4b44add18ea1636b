"""Repeated lines against plain counting.  All lines are made up for the tests."""

import random
from collections import defaultdict

import pytest

from indicata.llm import durable
from indicata.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("bits, sent", [(1 << 20, 500_000), (1 << 12, 0)])
def test_equals_plain_counting(spark, documents, monkeypatch, bits, sent):
    """With filters that are nearly empty or quite full, and with and without broadcasts."""
    monkeypatch.setattr(durable, "BROADCAST_ROWS", sent)
    draw = random.Random(3)
    pool = [f"Línea number {i} of a page, " + "ab cÉ " * draw.randrange(2, 9) for i in range(150)]
    rows = [(i, "\n".join(draw.choice((str.upper, str.strip, str))(draw.choice(pool)) for _ in range(draw.randrange(9)))) for i in range(300)]
    rows += [(1000 + i, f"{i}\n{pool[0]}\n\t{pool[0]}\x0b\r\n{i}") for i in range(200)]
    rows += [(None, pool[0]), (None, None), (7, pool[0]), (7, pool[0]), (2000, None), (2001, ""), (2002, "\n\n")]
    rows += [(3000, "\n".join(f"A line of its own with the number {i:09}" for i in range(50_000)) + "\n" + pool[0])]
    found = drop_repeated_lines(documents(rows).selectExpr("*", "1 as line", "2 as keeper"), filter_bits=bits)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows), key=str)


def test_no_documents(documents):
    assert drop_repeated_lines(documents([])).isEmpty()
