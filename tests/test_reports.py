"""Reports over the feeds and landed text, with rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os


from feedwork.plans import sensors
from feedwork.schemas import OMS_ORDERS, SENSOR_FEED

from conftest import rows

T0 = dt.datetime(2026, 3, 2, 23, 0)
HOUR = dt.timedelta(hours=1)
FIELDS = [f.split()[0] for f in OMS_ORDERS.split(", ")]


def land(spark, folder, schema, data):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def orders(spark, folder, data):
    """Orders of (id, store_code, store_name, created_at)."""
    full = [tuple({"id": i, "store_code": code, "store_name": name, "created_at": when, "updated_at": when}.get(f) for f in FIELDS)
            for i, code, name, when in data]
    land(spark, f"{folder}/oms_orders.parquet", OMS_ORDERS, full)


def test_one_bad_line_rejects_its_file(spark, scratch):
    lines = {"f1": ["a,1,1.5", "a,1,1.5", "b,2, 3 "], "f2": ["a,1,1", "a,2,1", "a,3"], "f3": ["é,4,NaN"]}
    feed = [(10 * i + k, T0, file, line) for i, (file, texts) in enumerate(lines.items()) for k, line in enumerate(texts)]
    land(spark, f"{scratch}/sensor_feed.parquet", SENSOR_FEED, feed)
    out = os.path.join(scratch, "out")
    got = sensors.sensor_file_load_strict(spark, scratch, out).collect()
    assert sorted((r["line_id"], r["source_file"], r["sensor_id"], r["ts_s"]) for r in got) == [
        (0, "f1", "a", 1), (1, "f1", "a", 1), (2, "f1", "b", 2), (20, "f3", "é", 4)]
    assert math.isnan(next(r["value"] for r in got if r["source_file"] == "f3"))
    assert rows(spark.read.parquet(f"{out}/rejected"), "source_file", "bad_lines", "line_id", "line") == [("f2", 1, 12, "a,3")]


def test_silent_sensors(spark, scratch):
    seconds = {"a": [0, 300, 601, 601, 100], "b": [900], "c": [1200, -2**63]}
    feed = [(i, T0, "f", f"{s},{t},1") for i, (s, t) in enumerate((s, t) for s, times in seconds.items() for t in times)]
    land(spark, f"{scratch}/sensor_feed.parquet", SENSOR_FEED, feed)
    for size in (1, 1_000_000):
        got = sensors.sensor_outages(spark, scratch, rows_per_bucket=size)
        assert rows(got) == [("a", 300, 601), ("a", 601, None), ("c", -2**63, 1200)]
    assert rows(sensors.sensor_outages(spark, scratch, max_silence_s=598)) == [("a", 601, None), ("c", -2**63, 1200)]
