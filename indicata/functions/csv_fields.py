"""Split one CSV text line into its fields with native string functions.

Report files arrive as text lines whose tables are framed by titles, notes and
ragged rows, so each line is split on its own and the caller keeps only lines
with the expected number of fields.  Commas inside double quotes do not split,
and a doubled quote inside a quoted field stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicata.functions._util import as_col

# With a comma put in front of the line, every field is a comma followed by either
# a quoted field (doubled quotes inside) or an unquoted one.  One left-to-right
# pass; possessive quantifiers never backtrack.
_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def unquote_field(f: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and turn each doubled quote
    inside it into one quote; unquoted text is returned as it is."""
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike(r'^"[\s\S]*"$') & (F.length(f) >= 2),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def csv_fields(line, strip_cr: bool = False) -> Column:
    """Array of the line's fields, unquoted.  ``strip_cr`` drops one trailing
    carriage return first (files with CRLF line ends split on line feeds)."""
    text = as_col(line)
    if strip_cr:
        text = F.regexp_replace(text, r"\r$", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_COMMA_AND_FIELD), 1)
    return F.transform(fields, unquote_field)
