"""A table of bits that tells which of many numbers may be in a set.

Its size is fixed, so it can be sent to every task whatever the size of the set; a fuller
table only holds more numbers by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB.
TABLE_BITS = 27


def bit_table(marks: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """The table of a one-column DataFrame of whole numbers, of which the last ``bits`` bits
    count; these should be spread evenly."""
    spot = F.col(marks.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    cells = (marks.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << bits - 6, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the table holds each of ``marks``: always for those put in."""
    spots = marks.astype(np.int64) & (len(table) * 64 - 1)
    return (table[spots >> 6] >> (spots & 63).astype(np.uint64)) & np.uint64(1) == 1
