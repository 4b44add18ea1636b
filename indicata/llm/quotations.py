"""Rebuild conversations from messages that quote each other.

A message often carries what it answers as quoted lines.  Each quoted passage is looked
up among what earlier messages said themselves; the nearest one becomes the message it
replies to, and the quotes can go.  Of a passage that nobody said as a whole, because the
quote was trimmed or is answered in pieces, the sentences and runs of words are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicata.llm.batches import in_slices
from indicata.llm.bit_table import bit_table, may_hold
from indicata.llm.durable import durable

_QUOTE = re.compile(r"[ \t]{0,3}((?:>[ \t]?)+)")
_INTRODUCTION = re.compile(r".{0,200}\b(?:wrote|writes|écrit|schrieb|escribió)\s*:\s*", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s|(?<=[.!?…][\"'”’»)\]])\s|(?<=[。！？])")
_WORD = re.compile(r"\w+")
#: Words of a run, and how many neighbouring runs are represented by one of them.
RUN_WORDS, RUN_CHOICE = 6, 4
#: Messages of one passage that are searched in order at a time.
RANGE_ROWS = 10_000


class Parsed(NamedTuple):
    own: str
    passages: list[int]
    quotes: list[tuple[int, int]]  # level, passage


def passage_hash(lines: list[str]) -> int:
    """Equal for passages that differ only in case, white space and line breaks."""
    return _hash(_SPACE.sub(" ", " ".join(lines)).strip().lower())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def passage_parts(lines: list[str]) -> dict[int, int]:
    """Hashes of a passage's sentences and of runs of words in them, with their words.

    Of neighbouring runs the one with the least hash is taken, so passages that share a
    sentence, or ``RUN_WORDS + RUN_CHOICE - 1`` words in a row of one, share a part.
    """
    parts = {}
    for sentence in _SENTENCE_END.split(" ".join(lines).lower()):
        if words := _WORD.findall(sentence):
            runs = [_hash(" ".join(words[i:i + RUN_WORDS])) for i in range(len(words) - RUN_WORDS + 1)]
            for i in range(max(len(runs) - RUN_CHOICE + 1, min(len(runs), 1))):
                parts[min(runs[i:i + RUN_CHOICE])] = RUN_WORDS
            parts[_hash(" ".join(words))] = len(words)
    return parts


def parse_message(text: str, key: Callable[[list[str]], object] = passage_hash) -> Parsed:
    """What a message says itself, and the passages it says and quotes, each as the ``key``
    of its lines.  A passage is a run of lines of one quote level without an empty line."""
    own, passages, quotes, run, run_level = [], [], [], [], 0

    def close() -> None:
        if run:
            (quotes.append((run_level, key(run))) if run_level else passages.append(key(run)))
            run.clear()

    for line in text.splitlines():
        mark = _QUOTE.match(line)
        level, said = (mark[1].count(">"), line[mark.end():]) if mark else (0, line)
        if level and own and not run_level and _INTRODUCTION.fullmatch(own[-1]):
            run[-1:] = []
            own.pop()
        if level != run_level or not said.strip():
            close()
            run_level = level
        if said.strip():
            run.append(said)
        if not level:
            own.append(line)
    close()
    return Parsed("\n".join(own).strip(), passages, quotes)


def _parsed(messages: DataFrame) -> DataFrame:
    kind = messages.schema["message_id"].dataType.simpleString()
    quote = pa.struct([("level", pa.int32()), ("passage", pa.int64()), ("said", pa.string())])

    def described(level: int, lines: list[str]) -> dict:
        return {"level": level, "passage": passage_hash(lines), "said": " ".join(lines)}

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text=3):
            found = [parse_message(text or "", key=list) for text in batch.column(3).to_pylist()]
            columns = [pa.array([p.own for p in found], pa.string()),
                       pa.array([[passage_hash(lines) for lines in p.passages] for p in found], pa.list_(pa.int64())),
                       pa.array([[described(*q) for q in p.quotes] for p in found], pa.list_(quote))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns],
                                             ["message_id", "sent", "role", "text", "passages", "quotes"])

    return messages.mapInArrow(parse, f"message_id {kind}, sent long, role string, text string, "
                                      "passages array<long>, quotes array<struct<level:int,passage:long,said:string>>")


def _quoted_parts(quotes: DataFrame) -> DataFrame:
    """``quotes`` (sent, message_id, level, said) -> a row for each part of what is quoted,
    with its words."""
    kind = quotes.schema["message_id"].dataType.simpleString()

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text=3):
            found = [passage_parts([said]) for said in batch.column(3).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(hashes) for hashes in found]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(row) for i in range(3)), pa.array([h for hashes in found for h in hashes], pa.int64()),
                 pa.array([n for hashes in found for n in hashes.values()], pa.int32())],
                ["sent", "message_id", "level", "passage", "words"])

    return quotes.mapInArrow(parts, f"sent long, message_id {kind}, level int, passage long, words int")


def _said_parts(parsed: DataFrame, quoted: DataFrame) -> DataFrame:
    """(sent, message_id, passage) of the parts that a message says itself and that may be
    among the ``quoted`` ones."""
    kind = parsed.schema["message_id"].dataType.simpleString()
    shared = parsed.sparkSession.sparkContext.broadcast(bit_table(quoted.select("passage")))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text=2):
            found = [{h for lines in parse_message(text, key=list).passages for h in passage_parts(lines)}
                     for text in batch.column(2).to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(hashes) for hashes in found])
            part = np.array([h for hashes in found for h in hashes], np.int64)
            kept = may_hold(shared.value, part)
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(row[kept], pa.int64())) for i in (0, 1)),
                                              pa.array(part[kept])], ["sent", "message_id", "passage"])

    return parsed.select("sent", "message_id", "text").mapInArrow(parts, f"sent long, message_id {kind}, passage long")


def _replies(parsed: DataFrame) -> DataFrame:
    """(message_id, reply_to) of the messages with a quote that has an earlier original.

    Parts are looked up only for quotes further out than any that was found as a whole.
    """
    rows, first, last = parsed.agg(F.count("*"), F.min("sent"), F.max("sent")).first()
    width = max(1, ((last or 0) - (first or 0)) * RANGE_ROWS // max(rows, 1))
    span = F.floor((F.col("sent") - F.lit(first or 0)) / width)
    quotes = parsed.select("sent", "message_id", F.explode("quotes").alias("q"))
    said = parsed.select("sent", "message_id", F.explode(F.array_distinct("passages")).alias("passage"))
    whole = durable(_originals(said, quotes.select("sent", "message_id", "q.level", "q.passage", F.lit(0).alias("words")), span)
                    .groupBy("message_id").agg(F.min(F.struct("level", (-F.col("original.sent")).alias("age"),
                                                              F.col("original.message_id").alias("to"))).alias("best")))
    trimmed = durable(_quoted_parts(quotes.join(whole, "message_id", "left").where("best is null or q.level < best.level")
                                    .select("sent", "message_id", "q.level", "q.said")))
    found = whole.select("message_id", F.col("best.to").alias("reply_to"))
    if trimmed.isEmpty():
        return found
    #: The original that shares most with the quotes of a level; the latest of equals.
    shared = (_originals(durable(_said_parts(parsed, trimmed)), trimmed, span).groupBy("message_id", "level", "original")
              .agg(F.sum("words").alias("words")).groupBy("message_id")
              .agg(F.min(F.struct("level", (-F.col("words")).alias("less"), (-F.col("original.sent")).alias("age"),
                                  F.col("original.message_id").alias("to"))).alias("best"))
              .select("message_id", F.col("best.to").alias("nearer")))
    return (found.join(shared, "message_id", "full")
            .select("message_id", F.coalesce("nearer", "reply_to").alias("reply_to")))


def _originals(said: DataFrame, quoted: DataFrame, span: Column) -> DataFrame:
    """``quoted`` (sent, message_id, level, passage, words) with the ``original`` of each in
    ``said`` (sent, message_id, passage), if it has one: the latest sent before it.

    A passage that very many messages share is searched in ranges of time, and only the
    latest original of each range is carried on to the next ones.
    """
    both = (said.withColumns({"level": F.lit(None).cast("int"), "words": F.lit(None).cast("int")})
            .unionByName(quoted).withColumn("range", span))
    original = F.when(F.col("level").isNull(), F.struct("sent", "message_id"))
    #: Quotes before originals of the same moment, so that a message never answers itself.
    so_far = (Window.partitionBy("passage", "range").orderBy("sent", F.col("level").isNull(), "message_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    near = both.withColumn("near", F.last(original, ignorenulls=True).over(so_far)).where("level is not null")
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = (both.groupBy("passage", "range").agg(F.max(original).alias("latest"))
           .select("passage", "range", F.last("latest", ignorenulls=True).over(before).alias("far")))
    return (near.join(far, ["passage", "range"]).withColumn("original", F.coalesce("near", "far"))
            .where("original is not null"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``messages`` (message_id, sent long, role, text) -> the same messages without their
    quotes, with ``reply_to``, ``conversation_id`` (the message that began it) and
    ``depth`` (replies since then).  Sorted by conversation, depth and time, every message
    follows what it answers.

    The outermost quote level that has an original decides, in whole passages or, where
    they have none, in parts.  Messages that quote nothing
    known begin a conversation; so do those with a null or empty text or a null time.
    Equal rows count as one message.  Different ones stay apart, also under one message_id
    or none; they may answer others and be answered like any.  Other columns are ignored.
    """
    messages = messages.select("message_id", F.col("sent").cast("long").alias("sent"),
                               F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    known = F.struct(F.col("message_id").alias("id"), F.xxhash64("sent", "role", "text").alias("mark"))
    parsed = durable(_parsed(messages.withColumn("message_id", known).dropDuplicates(["message_id"])))
    replies = _replies(parsed.where("sent is not null"))
    replies = durable(replies)
    climbing, arrived = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth")), []
    while not climbing.isEmpty():  # each round doubles the number of replies followed upwards
        above = climbing
        for part in arrived:
            above = above.unionByName(part)
        above = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        stepped = durable(climbing.join(above, "top", "left")
                          .select("message_id", F.coalesce("next", "top").alias("top"), "next",
                                  (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        arrived.append(stepped.where("next is null").drop("next"))
        climbing = stepped.where("next is not null").drop("next")
    nodes = climbing
    for part in arrived:
        nodes = nodes.unionByName(part)
    return (parsed.join(nodes.join(replies, "message_id"), "message_id", "left")
            .select(F.coalesce("top", "message_id")["id"].alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.col("message_id.id").alias("message_id"), F.col("reply_to.id").alias("reply_to"), "sent", "role", "text"))
