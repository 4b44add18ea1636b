"""Column expressions used across the jobs.  All are built from Spark's native
functions, so they stay inside whole-stage code generation."""

from indicata.functions.calendar import (
    iso_weekday, month_label, month_start, parse_iso_date, parse_month_label,
    week_start, year_month,
)
from indicata.functions.codes import (
    code_to_name, normalize_code, parse_grouped_int, share_pct, strip_chars,
    strip_suffix,
)
from indicata.functions.csv_fields import csv_fields, unquote_field
from indicata.functions.payload import typed_fields

__all__ = [
    "code_to_name", "csv_fields", "iso_weekday", "month_label", "month_start",
    "normalize_code", "parse_grouped_int", "parse_iso_date", "parse_month_label",
    "share_pct", "strip_chars", "strip_suffix", "typed_fields", "unquote_field",
    "week_start", "year_month",
]
