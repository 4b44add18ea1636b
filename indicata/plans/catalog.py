"""Every query job by name: the public functions of the job modules that take
``(spark, tables)`` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from indicata.plans import alignment, anomalies, comparisons, health, nowcast, outcome, prices, refresh, reports, trends
from indicata.streaming import jobs as streams

_MODULES = (health, prices, reports, alignment, trends, nowcast, anomalies, comparisons, outcome, streams, refresh)
_NOT_QUERIES = {"reports", "responses", "bars", "region_names", "sector_lines_table",
                "rate_lines_table", "training_rows", "split_rows", "model_path",
                "load_or_train", "stream_root", "monthly_series_with_baseline"}


def jobs() -> dict[str, Callable]:
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _NOT_QUERIES or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables"]:
                out[name] = fn
    return out
