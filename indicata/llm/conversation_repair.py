"""Repair the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  What a repair costs depends only on each turn's role and
fault, a short signature that very many conversations share.  Signatures are put into an
automaton that shares their ends: a node stands for what is left of a conversation, so the
cheapest way on from it is worked out once per node and grammar state, for all
conversations that end alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.durable import durable

#: Costs of edits.  A truncated turn that isn't deleted adds 1.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"

# Grammar states: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_LEGAL = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER,
          (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The turn that a new or changed role gives in each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60


class Way(NamedTuple):
    """The cheapest way on: so many turns inserted, then one edit."""

    cost: int
    inserts: int
    edit: str
    state: int  # after the edit


def _with_inserts(plain: list[Way]) -> tuple[Way, ...]:
    """The best of no, one or two inserted turns before the next edit, by cost and then by
    the letters of the edits.  More would only lead back to an earlier state."""
    best = []
    for state in range(4):
        ways, at = [], state
        for inserts in range(3):
            way = plain[at]
            ways.append(way._replace(cost=way.cost + INSERT * inserts, inserts=inserts))
            at = _NEXT[at]
        best.append(min(ways, key=lambda way: (way.cost, "I" * way.inserts + way.edit)))
    return tuple(best)


#: The node of the empty end.
END = _with_inserts([Way(0 if state in (_START, _ASSISTANT) else _NEVER, 0, "", state) for state in range(4)])


def node(symbol: str, after: tuple[Way, ...]) -> tuple[Way, ...]:
    """The node of one more turn before ``after``.  The symbol is ``d`` for a turn that must
    go, else the role's initial (``o`` for others), as a capital if the turn is truncated."""
    plain = []
    for state in range(4):
        ways = [Way(DELETE + after[state].cost, 0, "D", state)]
        if symbol != "d":
            extra, kept, changed = TRUNCATED * symbol.isupper(), _LEGAL.get((state, symbol.lower())), _NEXT[state]
            ways.append(Way(REROLE + extra + after[changed].cost, 0, "R", changed))
            if kept is not None:
                ways.append(Way(extra + after[kept].cost, 0, "K", kept))
        plain.append(min(ways, key=lambda way: (way.cost, way.edit)))
    return _with_inserts(plain)


def _edits(path: list[tuple[Way, ...]]) -> tuple[int, str, list[dict]]:
    """Cost, letters and steps of the cheapest way from the last node of ``path`` to its first."""
    state, letters, steps = _START, [], []
    for place, ways in enumerate(reversed(path)):
        way, at = ways[state], state
        for _ in range(way.inserts):
            at = _NEXT[at]
            letters.append("I")
            steps.append({"place": None, "edit": "I", "role": _ROLE[at]})
        letters.append(way.edit)
        if way.edit in ("K", "R"):
            steps.append({"place": place, "edit": way.edit, "role": _ROLE[way.state] if way.edit == "R" else None})
        state = way.state
    return path[-1][_START].cost, "".join(letters), steps


_STEPS = pa.list_(pa.struct([("place", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))


def repair_plans(signatures: DataFrame) -> DataFrame:
    """Distinct ``signature`` values -> (signature, cost, audit, steps).

    They are sorted by their ends, so those that end alike follow each other.  Only the
    nodes of the last signature are kept, and the next one starts from what it shares with
    that; a task needs memory for one signature, however many there are.
    """

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last = [END], ""
        for batch in batches:
            rows = []
            for backwards in batch.column(0).to_pylist():
                shared = len(commonprefix((backwards, last)))
                del path[shared + 1:]
                for symbol in backwards[shared:]:
                    path.append(node(symbol, path[-1]))
                rows.append((backwards[::-1], *_edits(path)))
                last = backwards
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], _STEPS)],
                ["signature", "cost", "audit", "steps"])

    backwards = signatures.select(F.reverse("signature").alias("backwards"))
    return (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(plan, "signature string, cost long, audit string, "
                              "steps array<struct<place:int,edit:string,role:string>>"))


def judged_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the ``place`` of each in its conversation,
    its first ``fault`` (blank, duplicate or truncated), the ``symbol`` of role and fault,
    whether it begins a ``new_turn`` number, and whether its role may not follow the one
    before (``illegal``)."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, said = F.substring("role", 1, 1), F.rtrim("text", F.lit(SPACE))
    before = F.lag(initial).over(in_order)
    rows = rows.repartition("conv_id").withColumns({
        "place": F.row_number().over(in_order) - 1,
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")})
    fault = (F.when(said == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.withColumn("fault", fault).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d")
        .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge and repair the conversations of ``turns`` (conv_id, turn, role, text).

    Returns a report with a row per conversation, and the repaired turns (conv_id, step,
    turn, role, text, edit) in the order of ``step``.  The report has the missing turn
    numbers (``gaps``), the turns by first fault (``blank``, ``duplicate``, ``truncated``),
    neighbours whose roles may not follow each other (``illegal``), the ``cost`` of the
    repair and its edits by initial (``audit``): Keep, Rerole, Delete, Insert.

    Blank turns and those with the role and text of an earlier one are deleted.  Of equally
    cheap repairs the first by the letters of its audit is taken.  A null role or text
    counts as one space; turns without a number come first, turns with one number are
    ordered by role and text.  Rows without a conv_id belong to no conversation and are left
    out; other columns are ignored.
    """
    judged = judged_turns(turns)
    fault = lambda kind: F.count_if(F.col("fault").eqNullSafe(kind)).alias(kind)
    symbols = F.sort_array(F.collect_list(F.struct("place", "symbol")))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    found = durable(judged.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(symbols, lambda s: s.symbol), "").alias("signature")))
    planned = found.join(durable(repair_plans(found.select("signature").distinct())), "signature")
    steps = (planned.select("conv_id", F.posexplode("steps").alias("step", "s"))
             .select("conv_id", "step", "s.place", "s.edit", F.col("s.role").alias("new_role")))
    repaired = (steps.join(judged.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"], "left")
                .select("conv_id", "step", "turn", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "edit"))
    return planned.drop("signature", "steps"), repaired
