"""Spans found in texts: how they are kept, written out and counted."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points, the end is exclusive.  ``base`` spans match a
#: pattern that is a finding by itself; the others rest on their score.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"


class Taken:
    """Places of a text that are taken, asked for overlaps in logarithmic time."""

    def __init__(self, places: Iterable[tuple[int, int]]):
        places = sorted(places)
        self.starts = [start for start, _ in places]
        self.ends = list(accumulate((end for _, end in places), max))

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def in_order(spans: list[tuple], kinds: tuple[str, ...]) -> list[tuple]:
    """By start, then by the order of the kinds."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def base_only(spans: Column) -> Column:
    return F.filter(spans, lambda s: s.base)


def count_of(spans: Column, kind: str) -> Column:
    """How many base spans of a kind there are."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("long")
