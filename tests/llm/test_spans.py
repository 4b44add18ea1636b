"""All addresses, numbers and keys here are made up for the tests."""

import base64
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicata.llm.personal_data import (find_personal_data, luhn, mask_personal_data, mod_97, personal_spans,
                                        without_personal_data)
from indicata.llm.secret_scan import _step_up, chance_of_writing, encoding_of, find_secrets, proposed_secrets, randomness
from indicata.llm.spans import Taken, base_only, count_of, listed

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@given(st.text(alphabet="a1.@-%25 +9é𝒳", max_size=30))
@settings(max_examples=1000)
def test_fast_patterns_find_what_the_plain_ones_do(text):
    found = personal_spans(text)
    assert [s[1:3] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    assert [s[1:3] for s in found if s[0] == "ip"] == [
        m.span() for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def checked(number):
    """The Luhn sum, digit by digit."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


@given(st.lists(st.sampled_from(["4111111111111111", "41111111", "5500 0000", "0004", "+", "1", "7 (743) 55", "-", " ", "--", ".", "é", "0" * 14]), max_size=9))
@settings(max_examples=1500)
def test_numbers_found_are_those_of_the_plain_patterns(parts):
    text = "".join(parts)
    found = personal_spans(text)
    assert [s[1:3] for s in found if s[0] == "card"] == [m.span() for m in NUMBER.finditer(text) if checked(m[0])]
    assert [s[1:3] for s in found if s[0] == "phone"] == [
        m.span() for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]


@given(st.lists(st.sampled_from(["password", "PassWord", "to\u212aen", "token", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678",
                                 "0123456789ab", "cdef", "G", "x.", "é", "\n"]), max_size=9))
@settings(max_examples=1500)
def test_plain_secrets_found_are_those_of_the_plain_patterns(parts):
    text = "".join(parts)
    found = proposed_secrets(text)
    places = lambda kind: [s[1:3] for s in found if s[0] == kind]
    assert places("assign") == [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    assert places("access") == [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    assert places("hex") == [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_step_up_rule_equals_the_plain_one_to_a_step(spark):
    draw, width = random.Random(9), 2 ** (1 / 16)
    for ordinary, strange in ((200, 0), (300, 40), (5, 60)):
        chances = sorted([draw.random() for _ in range(ordinary)] + [draw.random() ** 3 * 1e-3 for _ in range(strange)])
        rows = spark.createDataFrame([(c, 10, 40) for c in chances], 'score double, start int, end int')
        cut = _step_up(rows, len(chances), 30.0, 0.05)
        plain = lambda share: max((k for k, c in enumerate(chances, 1) if c * len(chances) <= share * k), default=0)
        assert plain(0.05 / width) <= sum(c <= cut for c in chances) <= plain(0.05)


def test_very_long_texts(documents):
    text = "a9 " * 500_000 + "token=abcdef123 " + "f" * 200_000 + " me@example.org"
    assert [s.kind for s in find_secrets(documents([(1, text)])).first().spans] == ["assign", "hex"]
    assert [s.kind for s in find_personal_data(documents([(1, text)])).first().spans] == ["email"]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9)), max_size=6), st.integers(0, 20), st.integers(1, 9))
def test_taken_places_meet_what_overlaps(places, start, length):
    places = [(a, a + n) for a, n in places]
    assert Taken(places).meets(start, start + length) == any(start < b and a < start + length for a, b in places)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765431")


@pytest.mark.parametrize("text, kinds", [
    ("pay 4111-1111 1111 1111 now", ["card"]),
    ("pay 4111-1111 1111 1112 now", []),
    ("+1 (743) 555-3824", ["phone"]),
    ("+12 34", []),
    ("IBAN GB82 WEST 1234 5698 7654 32.", ["iban"]),
    ("GB82 WEST 1234 5698 7654 32 ACME BANK", ["iban"]),
    ("IBAN DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32", ["iban", "iban"]),
    ("IBAN AB12 GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("call (743) 555-3824", ["national_phone"]),
    ("part 743-555-3824", []),
    ("SSN 123-45-6789", ["social_security"]),
    ("300.1.1.1 1.2.3.4.5", ["ip"]),
    ("9" * 6000 + ".1.1.1", []),
])
def test_context_and_checks_decide(text, kinds):
    assert [s[0] for s in personal_spans(text)] == kinds


def test_masking_keeps_the_rest(documents):
    rows = [(1, "é𝒳 write a.b@c.org!"), (2, None), (3, ""), (4, "clean")]
    found = {r.doc_id: r for r in mask_personal_data(documents(rows)).collect()}
    assert (found[1].text, found[1].n_chars) == ("é𝒳 write [email]!", 17)
    assert [found[i].text for i in (2, 3, 4)] == [None, "", "clean"] and found[4].n_chars == 5
    assert without_personal_data("a@b.c a@b.c") == "[email] [email]"


def test_span_report(documents):
    rows = [(1, "𝒳 1.2.3.4 a@b.cd"), (2, None), (2, None)]
    found = find_personal_data(documents(rows))
    report = found.select("doc_id", count_of(F.col("spans"), "ip").alias("n"), listed(base_only(F.col("spans"))).alias("s"))
    assert sorted(map(tuple, report.collect())) == [(1, 1, "ip:2:9,email:10:16"), (2, 0, ""), (2, 0, "")]


def test_known_forms_of_secrets():
    text = f"PassWord: \"abc123\" api_key=xyz token = '{'0af3' * 10}' AKIA{'A1' * 8} {'deadbeef' * 3}"
    assert [(kind, text[a:b]) for kind, a, b, base, _ in proposed_secrets(text) if base] == [
        ("assign", 'PassWord: "abc123'), ("assign", f"token = '{'0af3' * 10}"), ("hex", "0af3" * 10),
        ("access", f"AKIA{'A1' * 8}"), ("hex", "deadbeef" * 3)]


def test_randomness_tests_accept_random_keys_and_reject_patterns():
    r = random.Random(1)
    keys = [base64.b64encode(r.randbytes(36)).decode() for _ in range(200)]
    passed = [k for k in keys if min(randomness(k, encoding_of(k))) * 3 > 0.001]
    assert len(passed) >= 195
    assert max(chance_of_writing(k, "base64") for k in passed) < 0.02
    for pattern in ("abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz", "Aa" * 24, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"):
        assert min(randomness(pattern, encoding_of(pattern))) * 3 < 0.001


def test_random_keys_are_told_from_long_words_across_the_corpus(documents):
    r = random.Random(2)
    keys = {i: base64.b64encode(r.randbytes(36)).decode().replace("+", "x").replace("/", "y") for i in range(20)}
    syllables = ["the", "ation", "ing", "er", "con", "ment", "able", "re", "in"]
    words = {i: "".join(r.choice(syllables) for _ in range(9)) for i in range(100, 300)}
    rows = [(i, f"see {s} here") for i, s in {**keys, **words}.items()] + [(999, None), (999, None)]
    found = {row.doc_id for row in find_secrets(documents(rows)).where(F.size("spans") > 0).collect()}
    assert len(found & set(keys)) >= 19 and len(found - set(keys)) <= 1
    assert find_secrets(documents([])).count() == 0
