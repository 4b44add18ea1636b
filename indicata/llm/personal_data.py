"""Personal data in free text: patterns propose, checksums confirm, context weighs.

E-mail addresses, network addresses, payment cards and international phone numbers are
findings wherever their pattern and check hold.  Bank accounts, national phone numbers
and social-security numbers look like many other things; they count if their checksum
holds or words near them say so.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import in_slices
from indicata.llm.spans import SPANS, Taken, in_order

KINDS = ("email", "ip", "card", "phone", "iban", "national_phone", "social_security")
#: Score of a span by its pattern and check alone.
PATTERN_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8,
                 "national_phone": 0.4, "social_security": 0.4}
#: Words that make a kind more likely when they stand near a span.
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "mastercard", "payment", "carte", "karte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "telefono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "telefono"),
    "social_security": ("ssn", "social security", "social-security"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.6
SHORTEST_ACCOUNT = 15

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_GROUPS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")
_SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]")
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(map(re.escape, words)) + r")\b", re.IGNORECASE)
            for kind, words in CONTEXT_WORDS.items()}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(map(int, doubled))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the remainder it must have."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, (done := match.end())


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check.  Capitals after a number can look like a part
    of it, so words are taken off the end until the rest passes.  What was taken off can
    begin the next number."""
    done = 0
    while match := _IBAN.search(text, done):
        start, end = match.span()
        done = start + 1
        while len(account := text[start:end].replace(" ", "")) >= SHORTEST_ACCOUNT:
            if mod_97(account):
                yield start, end
                done = end
                break
            end = max(text.rfind(" ", start, end), start)


def _proposed(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Spans that pass their check, with whether they are findings by themselves."""
    for start, end in _emails(text):
        yield "email", start, end, True
    for m in _DIGIT_GROUPS.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", *m.span(), True
    for m in _LONG_NUMBER.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span(), True
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span(), True
    for start, end in _accounts(text):
        yield "iban", start, end, False
    for kind, pattern in (("national_phone", _NATIONAL), ("social_security", _SOCIAL)):
        for m in pattern.finditer(text):
            yield kind, *m.span(), False


def personal_spans(text: str, least_score: float = LEAST_SCORE) -> list[tuple[str, int, int, bool, float]]:
    """(kind, start, end, base, score) of every finding, in order."""
    found, proposed = [], list(_proposed(text))
    taken = Taken((start, end) for _, start, end, base in proposed if base)
    for kind, start, end, base in proposed:
        near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
        score = min(1.0, PATTERN_SCORE[kind] + CONTEXT_BONUS * (_CONTEXT[kind].search(near) is not None))
        if not base and (score < least_score or taken.meets(start, end)):
            continue
        found.append((kind, start, end, base, score))
    return in_order(found, KINDS)


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Add ``spans``, the personal data found in each whole ``text``, to (doc_id, text).

    A null or empty text has no spans; repeated rows are searched each time; other columns
    are ignored.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [[dict(zip(("kind", "start", "end", "base", "score"), span))
                     for span in personal_spans(text or "", least_score)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _ROWS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(search, f"doc_id {kind}, spans {SPANS}"))


_ROWS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("base", pa.bool_()), ("score", pa.float64())]))


def without_personal_data(text: str | None, least_score: float = LEAST_SCORE) -> str | None:
    """The text with each finding replaced by its kind, such as ``[email]``."""
    parts, done = [], 0
    for kind, start, end, _, _ in personal_spans(text, least_score) if text else ():
        if end > done:
            parts += [text[done:start], f"[{kind}]"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]]) if parts else text


def mask_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with each finding in ``text`` replaced by its kind, such as ``[email]``.

    All rows and columns stay.  Where the text changes, ``n_chars``, if there is such a
    column, gets its new length.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        slices = in_slices([pa.RecordBatch.from_arrays([texts], ["text"])], text=0)
        return pa.array([without_personal_data(text, least_score) for part in slices for text in part.column(0).to_pylist()], pa.string())

    masked = mask(F.col("text").cast("string"))
    columns = {"text": masked}
    if "n_chars" in docs.columns:
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(masked != F.col("text"), length).otherwise(F.col("n_chars"))
    return docs.withColumns(columns)
