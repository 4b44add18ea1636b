import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.llm.tier_packing import TierPacker, pack_in_tiers, step_groups
from indicata.llm.token_matrices import best_fit_decreasing, token_matrices
from indicata.llm.tokens import ADDED_TOKENS, encoder, vocabulary_path

ODD = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 3000), (5, "x\n\n  y \t"), (5, "x\n\n  y \t"),
       (None, "no id"), (7, "𝒳é中 <|endoftext|>")]


@pytest.fixture(scope="module")
def encode():
    return encoder(vocabulary_path()).encode


PARTS = st.sampled_from([*"ab 1.'s\n\té中\x85\x1c", " ", " ", "  ", "<|endoftext|>", "𝒳"])


@given(st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=6))
@settings(max_examples=200, deadline=None)
def test_ids_equal_those_of_the_plain_tokenizer(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = encoder(vocabulary_path()).encode(texts)
    assert [ids.tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_added_tokens_in_packed_texts_have_their_single_id(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, "one <|endoftext|> two"), (2, "<|endoftext|><|endoftext|>"), (3, "three  "), (4, "")]
    pieces = pack_in_tiers(documents(rows), end_id=0, added=ADDED_TOKENS).collect()
    assert {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces} == {i: plain.encode(t).ids + [0] for i, t in rows}


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(documents, encode):
    words = random.Random(3)
    rows = ODD + [(i, " ".join(words.choice(["the", "of", "and", "packing"]) for _ in range(words.randrange(400))))
                  for i in range(100, 300)]
    pieces = pack_in_tiers(documents(rows).repartition(3), end_id=0).collect()
    texts = {}
    for i, text in rows:
        texts.setdefault(i, []).append(np.append(encode([text or ""])[0], 0).astype("<u4").tobytes())
    got = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) >= 0
        got.setdefault(p.doc_id, {}).setdefault(p.start, []).append(p.ids)
    for i, expected in texts.items():
        assert sum(len(ids) for parts in got[i].values() for ids in parts) == sum(map(len, expected))
        if len(expected) == 1:
            assert b"".join(parts[0] for _, parts in sorted(got[i].items())) == expected[0]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.context))
    incomplete = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        total, context = sum(n for _, n, _ in parts), parts[0][2]
        assert total <= context
        incomplete += total < context
    assert incomplete <= 3  # at most one for each partition


def test_packing_an_empty_table(documents):
    assert pack_in_tiers(documents([])).count() == 0
    assert token_matrices(documents([])).count() == 0


@given(st.lists(st.integers(1, 64), max_size=60))
def test_windows_are_full_but_for_the_last(lengths):
    packer = TierPacker((64, 16, 4), least=2)
    for number, length in enumerate(lengths):
        packer.add(number, 0, length)
    windows = list(packer.windows(last=True))
    sizes = [sum(b - a for _, a, b in window) for _, window in windows]
    assert all(size == context for size, (context, _) in list(zip(sizes, windows))[:-1])
    covered = sorted((d, t) for _, window in windows for d, a, b in window for t in range(a, b))
    assert covered == [(d, t) for d, n in enumerate(lengths) for t in range(n)]


def test_step_groups_have_one_context_and_even_costs():
    groups = step_groups([4] * 8 + [2] * 4, [8, 7, 6, 5, 4, 3, 2, 1, 1, 1, 1, 1], 16)
    assert sorted(groups) == [0] * 4 + [1] * 4 + [2] * 4
    assert sum(c for c, g in zip([8, 7, 6, 5, 4, 3, 2, 1], groups) if g == 0) == 18


@given(st.lists(st.integers(1, 50), max_size=80))
def test_best_fit_takes_the_fullest_row_that_has_room(lengths):
    rows, room = [], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(rows)) if room[r] >= lengths[piece]]
        if fits:
            row = min(fits, key=lambda r: room[r])
        else:
            row = len(rows)
            rows.append([])
            room.append(50)
        rows[row].append(piece)
        room[row] -= lengths[piece]
    found = best_fit_decreasing(lengths, 50)
    assert sorted(p for row in found for p in row) == list(range(len(lengths)))
    assert sorted(sum(lengths[p] for p in row) for row in found) == sorted(50 - r for r in room)


def test_matrices_give_every_document_back(documents, encode):
    rows = [r for r in ODD if r[0] is not None]
    back, copies = {}, {}
    for m in token_matrices(documents(rows).coalesce(1), context=64, rows=4).collect():
        ids, positions = np.frombuffer(m.ids, "<u2"), np.frombuffer(m.position_ids, "<u2")
        assert len(ids) == len(positions) == m.rows * 64 == m.cumulative_lengths[-1]
        for doc, start, a, b in zip(m.doc_ids, m.doc_starts, m.cumulative_lengths, m.cumulative_lengths[1:]):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 64 == (b - 1) // 64
            if start >= 0:
                back.setdefault(doc, {})[start] = ids[a:b].tolist()
                copies[doc, start] = copies.get((doc, start), 0) + 1
    assert copies[5, 0] == 2
    for i, text in rows:
        assert sum((part for _, part in sorted(back[i].items())), [])[:-1] == encode([text or ""])[0].tolist()
