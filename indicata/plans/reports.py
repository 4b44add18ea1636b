"""Economic report jobs: pull the data tables out of report-style CSV text and
turn them into typed monthly series.

* ``sector_report_lines``: a wide-by-month output report, one text line per row.
  Data lines hold a sector label and 84 monthly values (January 2016 to December
  2022) with thousands separators; ``..`` and ``x`` mark missing cells.
* ``rate_report_lines``: a monthly jobless-rate report (CRLF lines), one line per
  month ``MMM-yy`` with the national rate and ten regional rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions import month_label, parse_grouped_int, parse_month_label
from indicata.operators import avg_by_group, filter_date_range, split_total_rows
from indicata.sources import read_table, report_records

# Layout of the sector report: label + 84 months from January 2016.
SECTOR_FIELDS = 85
FIRST_MONTH = "2016-01-01"
HEADER_LABEL = "Sector"
# The grand-total line, matched exactly (two spaces, trailing footnote digit).
TOTAL_LABEL = "All sectors  [T000] 3"
# Window of the sector averages.
AVERAGE_START, AVERAGE_END = "2019-01-01", "2021-08-01"

# Layout of the rate report: month label, national rate, ten regional rates.
RATE_FIELDS = 12
RATE_REGIONS = ("AV", "BK", "CL", "DW", "EF", "GH", "HR", "KN", "LM", "MV")
NATIONAL = "national"
RATE_LABEL_FORMAT = "MMM-yy"
RATE_LABEL_PATTERN = r"^[A-Za-z]{3}-[0-9]{2}$"


def _blank(c):
    return F.coalesce(F.trim(c) == "", F.lit(True))


def sector_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the sector report: exactly 85 fields, a first field that is
    neither blank nor the header label, and at least one non-blank value.
    Adds ``label`` (byte-order mark removed), ``first_field`` (as read) and
    ``cells`` (the 84 monthly cells)."""
    recs = report_records(lines, SECTOR_FIELDS)
    first = F.col("fields")[0]
    label = F.regexp_replace(first, "^\ufeff", "")
    cells = F.slice("fields", 2, SECTOR_FIELDS - 1)
    has_value = F.exists(cells, lambda x: F.trim(x) != "")
    return (recs.select("line_no", label.alias("label"), first.alias("first_field"),
                        cells.alias("cells"))
                .where(~_blank(F.col("label")) & (F.col("label") != HEADER_LABEL) & has_value))


def sector_cells(lines: DataFrame) -> DataFrame:
    """One row per data line and month, blank cells included: ``raw`` text and the
    integer ``value`` (NULL for blank, ``..``, ``x`` or non-integers)."""
    data = sector_lines(lines)
    cells = data.select("line_no", "label", "first_field",
                        F.posexplode("cells").alias("k", "raw"))
    return cells.select("line_no", "label", "first_field",
                        F.add_months(F.lit(FIRST_MONTH).cast("date"), F.col("k")).alias("month_start"),
                        "raw", parse_grouped_int("raw").alias("value"))


def sector_lines_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sector_report_lines")


def rate_lines_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "rate_report_lines")


def total_series(lines: DataFrame) -> DataFrame:
    """The grand-total line's monthly values: ``line_no, month_start, total_output``."""
    total, _ = split_total_rows(sector_cells(lines), "first_field", TOTAL_LABEL)
    return total.select("line_no", "month_start", F.col("value").alias("total_output"))


def rate_rows(lines: DataFrame) -> DataFrame:
    """Month lines of the rate report: 12 fields, an ``MMM-yy`` label and a national
    rate cell that is not blank.  Adds ``month_start`` and ``rates`` (11 cells)."""
    recs = report_records(lines, RATE_FIELDS, strip_cr=True)
    label = F.col("fields")[0]
    month = F.when(label.rlike(RATE_LABEL_PATTERN), parse_month_label(label, RATE_LABEL_FORMAT))
    return (recs.select(month.alias("month_start"), F.slice("fields", 2, RATE_FIELDS - 1).alias("rates"))
                .where(F.col("month_start").isNotNull() & ~_blank(F.col("rates")[0])))


def rate_table(lines: DataFrame) -> DataFrame:
    """Long table ``month_start, region, rate``: the national rate and each region's."""
    regions = F.array(*[F.lit(r) for r in (NATIONAL, *RATE_REGIONS)])
    long = rate_rows(lines).select("month_start", F.posexplode("rates").alias("k", "cell"))
    return long.select("month_start", F.element_at(regions, F.col("k") + 1).alias("region"),
                       F.trim("cell").try_cast("double").alias("rate"))


def national_rate(lines: DataFrame) -> DataFrame:
    return rate_rows(lines).select(
        "month_start", F.trim(F.col("rates")[0]).try_cast("double").alias("jobless_rate"))


def output_vs_rate(sector: DataFrame, rates: DataFrame) -> DataFrame:
    """Total output beside the national jobless rate for months in both reports.
    Both sides are month-sized (the total and the rate report appear once)."""
    total = total_series(sector).drop("line_no")
    return (total.join(F.broadcast(national_rate(rates)), on="month_start", how="inner")
                 .select("month_start", month_label("month_start").alias("month_label"),
                         "total_output", "jobless_rate"))


def sector_average(lines: DataFrame, total: str = TOTAL_LABEL, start: str = AVERAGE_START,
                   end: str = AVERAGE_END) -> DataFrame:
    """Mean monthly output per sector label between ``start`` and ``end`` (inclusive
    months), leaving out the line labelled exactly ``total``."""
    _, rest = split_total_rows(sector_cells(lines), "first_field", total)
    window = filter_date_range(rest.drop("label").withColumnRenamed("first_field", "label"),
                               "month_start", start, end)
    return avg_by_group(window, "label", "value", out="avg_output", count_out="n_values")


# ------------------------------------------------------------------ query jobs

def sector_report_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The sector report unpivoted to one typed cell per data line and month."""
    return sector_cells(sector_lines_table(spark, tables)).select(
        "line_no", "label", "month_start", "raw", "value")


def sector_average_output(spark: SparkSession, tables: str) -> DataFrame:
    """Mean monthly output per sector label, January 2019 to August 2021, with the
    grand-total line left out; lines with the same label are pooled."""
    return sector_average(sector_lines_table(spark, tables))


def sector_average_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Mean monthly output per sector label and calendar year (total line left out)."""
    _, rest = split_total_rows(sector_cells(sector_lines_table(spark, tables)),
                               "first_field", TOTAL_LABEL)
    return (rest.groupBy(F.col("first_field").alias("label"),
                         F.year("month_start").alias("year"))
                .agg(F.avg("value").alias("avg_output"), F.count("value").alias("n_values")))


def sector_total_series(spark: SparkSession, tables: str) -> DataFrame:
    """The grand-total output series, one value per month."""
    return total_series(sector_lines_table(spark, tables))


def jobless_rate_table(spark: SparkSession, tables: str) -> DataFrame:
    """National and regional jobless rates per month, as a long typed table."""
    return rate_table(rate_lines_table(spark, tables))


def sector_output_vs_jobless_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Total output beside the national jobless rate, months present in both."""
    return output_vs_rate(sector_lines_table(spark, tables), rate_lines_table(spark, tables))
