"""Plan checks: no Python in any batch plan, scans read only the columns a
job needs, and running totals are not windowed over one partition."""

from __future__ import annotations

import os
import re

import pytest

from feedwork.__main__ import JOBS
from feedwork.plans.sensors import checked_readings
from feedwork.sources.tables import read_table

from conftest import data_root

STREAM_OR_WRITING = {name for name in JOBS if "stream" in name or name.endswith("_ingest")} | {
    "order_extract_first_ten", "order_extract_full", "order_extract_incremental", "sales_lines_clean",
    "sales_line_quarantine", "sensor_readings_clean", "sensor_line_quarantine", "word_count_batch",
    "tag_unmatched", "text_line_scan", "order_change_sync", "sensor_file_load_strict", "file_keywords",
    "parse_sales_strict", "parse_readings_strict", "word_pairs_strict"}
BATCH_JOBS = sorted(set(JOBS) - STREAM_OR_WRITING)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, name):
    plan = executed_plan(JOBS[name](spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"Python|ArrowEval|BatchEval", plan), plan


@pytest.mark.parametrize("table,checked", [
    ("sensor_feed", checked_readings)])
def test_strict_checks_run_while_scanning(spark, table, checked):
    """The rows of the strict jobs, before these write them."""
    plan = executed_plan(checked(read_table(spark, os.path.join(data_root(), "sf0.001"), table)))
    assert "raise_error" in plan and not re.search(r"Python|ArrowEval|BatchEval|Exchange", plan), plan


@pytest.mark.parametrize("name,columns", [
    ("sensor_window_min_batch", "struct<line:string>"),
    ("store_totals", "struct<line:string>"),
    ("distinct_source_ids", "struct<source_id:bigint>"),
    ("parity_counts", "struct<value:int>"),
])
def test_scans_are_pruned(spark, name, columns):
    plan = executed_plan(JOBS[name](spark, os.path.join(data_root(), "sf0.001")))
    assert f"ReadSchema: {columns}" in plan


@pytest.mark.parametrize("name", ["sales_running_total_batch", "store_running_total", "sensor_event_time",
                                  "running_word_count_batch", "rolling_sum_batch", "route_running_sum"])
def test_running_windows_are_partitioned_by_bucket(spark, name):
    plan = executed_plan(JOBS[name](spark, os.path.join(data_root(), "sf0.001")))
    windows = re.findall(r"Window \[[^\n]*", plan)
    per_row = [w for w in windows if "__in_bucket" in w]
    assert per_row and all("__bucket" in w.split("windowspecdefinition(")[1] for w in per_row)
