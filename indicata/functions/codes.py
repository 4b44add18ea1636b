"""Codes, labels and simple arithmetic on report values."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicata.functions._util import as_col


WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalize_code(c) -> Column:
    """Entity code without white space at its ends, upper-cased; NULL when NULL or blank.

    Inner characters are kept, so ``' lm '`` and ``'Lm'`` both become ``'LM'``.
    """
    trimmed = F.trim(as_col(c), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.upper(trimmed))


def code_to_name(c, names: Mapping[str, str], default: str = "Common") -> Column:
    """Look a code up in a small literal mapping; unknown or NULL codes give ``default``."""
    if not names:
        return F.lit(default)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(mapping, as_col(c)), F.lit(default))


def strip_suffix(c, suffix: str) -> Column:
    """Remove one trailing ``suffix`` (exact case), e.g. ``XYZ.TRT`` -> ``XYZ``."""
    return F.regexp_replace(as_col(c), r"\Q" + suffix + r"\E$", "")


def strip_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(as_col(c), chars, "")


def parse_grouped_int(c) -> Column:
    """Integer written with thousands separators (``1,234``); NULL when not an integer
    (blank, ``..``, ``x``, decimals)."""
    return strip_chars(c, ",").try_cast("bigint")


def share_pct(part, total) -> Column:
    """``part / total * 100``, unrounded; NULL when either is NULL or the total is 0."""
    return F.try_divide(as_col(part), as_col(total)) * F.lit(100)
