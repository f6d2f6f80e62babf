"""Each job against its reference SQL (DuckDB over the same parquet tables),
at sf0.01 and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from feedwork.plans import  sensors, streams

from conftest import data_root

TABLES = ["sensor_feed", "store_feed", "oms_orders", "oms_order_changes", "text_lines", "tagged_events", "events", "documents"]


def _value(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    return v


def _normalised(rows):
    out = [tuple(_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_batched_watermark_emits_only_closed_windows(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = streams.sensor_window_min_batched_watermark(spark, folder)
    full = sensors.sensor_window_min_batch(spark, folder)
    # every emitted window exists in the batch result, and the newest ones stay open
    assert got.join(full, ["sensor_id", "window_start"], "left_anti").count() == 0
    assert 0 < got.count() < full.count()
