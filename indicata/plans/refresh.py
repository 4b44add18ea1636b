"""Refresh entry points over one input folder, writing under the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from indicata.plans import health, jobs
from indicata.session import qualified, work_dir


def _root(spark: SparkSession, name: str, tables: str) -> str:
    tag = hashlib.sha1(qualified(spark, tables).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{name}/{tag}"


def daily_refresh_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run landing, weekly, bars, report, alignment and model stages in order into a
    new run folder; stop at the first failed stage.  Returns the stage statuses."""
    out = f"{_root(spark, 'refresh', tables)}/run-{uuid.uuid4().hex[:12]}"
    return jobs.refresh_status(spark, jobs.daily_refresh(spark, tables, out))


def read_result_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Write the result folders of the data stages (all but the model) for
    ``tables``, load every one of them back as a typed table, and summarise them."""
    out = f"{_root(spark, 'results', tables)}/run-{uuid.uuid4().hex[:12]}"
    data_stages = tuple(s for s in jobs.STAGES if s[0] != "model")
    status = jobs.daily_refresh(spark, tables, out, data_stages)
    failed = [s for s in status if s[1] == "failed"]
    if failed:
        raise RuntimeError(f"stage {failed[0][0]} failed: {failed[0][3]}")
    return jobs.result_summary(jobs.load_results(spark, out))


def province_weekly_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly new cases and vaccine doses of every named region, each exported as its own
    labelled dataset, and all of them read back as one table."""
    out = f"{_root(spark, 'province-exports', tables)}/run-{uuid.uuid4().hex[:12]}"
    records = health.current_records(health.reports(spark, tables), ["change_cases", "change_vaccinations"])
    return jobs.read_province_exports(spark, jobs.export_provinces(records, health.region_names(spark, tables), out))
