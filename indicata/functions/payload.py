"""Typed columns from string-valued maps or structs (price fields, report cells)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicata.functions._util import as_col


def typed_fields(c, spec: Iterable[tuple[str, str, str]], is_map: bool = False) -> list[Column]:
    """One column per ``(key, name, type)``: the value under ``key`` cast to ``type``
    and aliased ``name``.

    ``c`` is a struct, or a map when ``is_map`` is set (a missing key then gives
    NULL).  Empty or unreadable values (``''``, ``n/a``) become NULL instead of
    failing the job."""
    src = as_col(c)
    out = []
    for key, name, dtype in spec:
        value = F.try_element_at(src, F.lit(key)) if is_map else src.getField(key)
        out.append(value.try_cast(dtype).alias(name))
    return out
