"""Tumbling windows, the per-line watermark and late lines."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from feedwork.operators.windows import tumbling_min
from feedwork.plans.sensors import with_late_flag

from conftest import rows


def test_window_edges_and_nan(spark):
    df = spark.createDataFrame(
        [("a", 9, 1.0), ("a", 10, 2.0), ("a", -1, 3.0), ("b", 100, float("nan")), ("b", 105, 1.0),
         ("a", 0, 0.5), ("a", 9, 1.0)],
        "sensor_id string, ts_s long, value double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in tumbling_min(df).collect()}
    assert got[("a", 0)] == (10, 0.5)
    assert got[("a", 10)] == (20, 2.0)
    assert got[("a", -10)] == (0, 3.0)
    assert math.isnan(got[("b", 100)][1])
    assert len(got) == 4


def test_lowest_reading_per_sensor_and_window(spark):
    readings = [("cellar", 1000, 12.5), ("cellar", 1009, 11.25), ("cellar", 1010, 14.0), ("attic", 1004, 27.5),
                ("attic", 1019, 26.0), ("attic", 1012, 29.75)]
    df = spark.createDataFrame(readings, "sensor_id string, ts_s long, value double")
    got = rows(tumbling_min(df), "sensor_id", "window_start", "min_value")
    assert got == [("attic", 1000, 27.5), ("attic", 1010, 26.0), ("cellar", 1000, 11.25), ("cellar", 1010, 14.0)]


def _arrivals(spark, readings):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    data = [(i, t0 + dt.timedelta(seconds=i), s, ts, v) for i, (s, ts, v) in enumerate(readings)]
    return spark.createDataFrame(data, "line_id long, received_at timestamp, sensor_id string, ts_s long, value double")


def test_late_lines_follow_the_per_line_watermark(spark):
    # windows [100,110) and [110,120); an event at 111 closes [100,110)
    readings = [("a", 101, 5.0), ("a", 115, 9.0), ("a", 102, 3.0), ("b", 103, 1.0), ("a", 111, 2.0),
                ("a", 200, 0.0), ("a", 112, 7.0), ("a", 199, 4.0)]
    flagged = with_late_flag(_arrivals(spark, readings), rows_per_bucket=2)
    late = sorted(r["line_id"] for r in flagged.where("late").collect())
    # 102 and 103 arrive after 115 (window 100 closed at 111); 112 arrives after 200
    assert late == [2, 3, 6]


def test_an_event_at_the_window_end_does_not_close_it(spark):
    readings = [("a", 101, 5.0), ("a", 110, 1.0), ("a", 109, 0.0), ("a", 111, 1.0), ("a", 108, 2.0)]
    flagged = with_late_flag(_arrivals(spark, readings), rows_per_bucket=1)
    assert sorted(r["line_id"] for r in flagged.where("late").collect()) == [4]


def test_carried_watermark_applies_to_the_first_rows(spark):
    readings = [("a", 101, 5.0), ("a", 130, 1.0)]
    flagged = with_late_flag(_arrivals(spark, readings), rows_per_bucket=1, carried_max_ts=125)
    assert [r["line_id"] for r in flagged.where(F.col("late")).collect()] == [0]
