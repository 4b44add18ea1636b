"""DataFrame -> DataFrame building blocks.  None of them collects rows, creates a
session or writes files; keys, measures and dates are parameters."""

from indicata.operators.aggregates import (
    avg_by_group, count_by_key, grand_total, max_date_by_key, monthly_from_weekly,
    total_across_keys, weekly_avg_by_key, weekly_sum_by_key,
)
from indicata.operators.cleaning import (
    drop_incomplete, drop_report_noise, filter_date_range, filter_weekday,
    keep_valid_payloads, project_fields, slice_by_key, split_total_rows,
)
from indicata.operators.reshape import (
    explode_map_series, explode_records, extract_metadata, unpivot_periods,
    with_columns_once,
)
from indicata.operators.versions import keep_latest

__all__ = [
    "avg_by_group", "count_by_key", "drop_incomplete",
    "drop_report_noise", "explode_map_series", "explode_records", "extract_metadata",
    "filter_date_range", "filter_weekday", "grand_total",
     "keep_latest", "keep_valid_payloads",
    "max_date_by_key", "monthly_from_weekly",
    "project_fields", "slice_by_key",
    "split_total_rows", "total_across_keys", "unpivot_periods", "weekly_avg_by_key",
    "weekly_sum_by_key", "with_columns_once",
]
