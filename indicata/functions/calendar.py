"""Calendar expressions: Friday-start weeks, weekdays, months and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicata.functions._util import as_col


def week_start(d, anchor: str = "FRI") -> Column:
    """The ``anchor`` weekday on or before ``d``; weeks run Friday to Thursday by default.

    ``next_day`` returns the first anchor day strictly after ``d``; a week earlier is
    the anchor day on or before ``d``.
    """
    return F.date_sub(F.next_day(as_col(d), anchor), 7)


def iso_weekday(d) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(as_col(d)) + 1).cast("int")


def month_start(d) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(as_col(d), "month")


def year_month(d) -> tuple[Column, Column]:
    """The calendar year and month of ``d`` as two integer columns."""
    c = as_col(d)
    return F.year(c), F.month(c)


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date; anything unreadable is NULL."""
    return F.try_to_date(as_col(c), "yyyy-MM-dd")


def parse_month_label(c, fmt: str = "MMMyy") -> Column:
    """A month label such as ``Jan16`` (``MMMyy``) or ``Jan-16`` (``MMM-yy``) as the
    first day of that month.  Two-digit years always mean 20yy.  Unreadable labels
    give NULL."""
    return F.try_to_date(as_col(c), fmt)


def month_label(d, fmt: str = "MMMyy") -> Column:
    """The month of ``d`` rendered as a label, e.g. ``Jan16``."""
    return F.date_format(as_col(d), fmt)
