"""Repairs against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

from indicata.llm.conversation_repair import END, _edits, node, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(signature: str) -> tuple[int, str]:
    """Uniform-cost search over (place, roles so far), by cost and then by letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        short = (place, roles[-1:] + ("+" if len(roles) > 1 else ""), audit[-2:] == "II")
        if short in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(short)
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", place, roles + role))
        if place < len(signature):
            turn = signature[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, roles))
            if turn != "d":
                late = turn.isupper()
                heapq.heappush(queue, (cost + late, audit + "K", place + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + late + 2, audit + "R", place + 1, roles + role))


def test_cheapest_edits_equal_a_search_over_all():
    draw = random.Random(5)
    for _ in range(1500):
        signature = "".join(draw.choices("suaodSUAO", k=draw.randrange(8)))
        path = [END]
        for symbol in reversed(signature):
            path.append(node(symbol, path[-1]))
        assert _edits(path)[:2] == cheapest(signature), signature


def test_faults_gaps_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi there"), (1, 3, "user", "Are you in?"), (1, 4, "assistant", "Yes."),
            (1, 4, "assistant", "Yes."), (2, None, None, None), (3, None, "user", "Hello!"), (3, 7, "assistant", "Hello.\n\t"),
            (None, 1, "user", "Whose is this?")]
    report, repaired = repair_conversations(spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as place", "1 as symbol"))
    assert {tuple(r) for r in report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()} == {
        (1, 1, 0, 1, 1, 2, 6, "KDKKD"), (2, 0, 1, 0, 0, 0, 3, "D"), (3, 0, 0, 0, 0, 0, 0, "KK")}
    turns = [tuple(r) for r in repaired.orderBy("conv_id", "step").select("conv_id", "turn", "role", "text").collect()]
    assert turns[-2:] == [(3, None, "user", "Hello!"), (3, 7, "assistant", "Hello.\n\t")]
    assert [t[2] for t in turns if t[0] == 1] == ["system", "user", "assistant"]


def test_very_long_and_no_conversations(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(20_000)]
    report, repaired = repair_conversations(spark.createDataFrame(long, TURNS))
    row = report.first()
    assert (row.cost, row.audit) == (0, "K" * 20_000) and repaired.count() == 20_000
    report, repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert report.isEmpty() and repaired.isEmpty()
