"""Stream jobs: results equal the batch form, and stopping and resuming on
the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from feedwork.plans import sensors, streams

from conftest import rows

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
STORE_SCHEMA = "line_id bigint, received_at timestamp, line string"
SENSOR_SCHEMA = "line_id bigint, received_at timestamp, source_file string, line string"


def land(spark, folder, schema, data):
    """Deliver one file of rows (made up for the test) into a landing folder."""
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def sales_rows(lines, start=0):
    return [(start + i + 1, T0 + dt.timedelta(seconds=start + i), line) for i, line in enumerate(lines)]


def test_per_record_results_follow_row_order_not_file_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", 1)
    sales = sales_rows(["a,10,1", "b,5,2", "a,10,1", "c,-3,3"])
    # A clock 100 s ahead makes the third line late; files land newest first.
    readings = [(i + 1, T0 + dt.timedelta(seconds=i), "f", f"probe,{second},{value}")
                for i, (second, value) in enumerate([(1000, 5.0), (1100, 7.0), (1001, 1.0)])]
    words = [(1, "f", 1, "ka lo"), (2, "f", 2, "ka"), (3, "f", 3, "lo ka")]
    events = [(i + 1, "orderTag", value, T0 + dt.timedelta(seconds=i)) for i, value in enumerate([4, 6, -1])]
    for row in reversed(sales):
        land(spark, f"{scratch}/store_feed.parquet", STORE_SCHEMA, [row])
    for row in reversed(readings):
        land(spark, f"{scratch}/sensor_feed.parquet", SENSOR_SCHEMA, [row])
    for row in reversed(words):
        land(spark, f"{scratch}/text_lines.parquet", "line_id bigint, path string, line_no int, line string", [row])
    for row in reversed(events):
        land(spark, f"{scratch}/tagged_events.parquet", "event_id bigint, tag string, value int, emitted_at timestamp", [row])
    totals = streams.sales_running_total_stream(spark, scratch, f"{scratch}/totals")
    assert rows(totals, "line_id", "total") == [(1, 10), (2, 15), (3, 25), (4, 22)]
    once = streams.sales_running_total_dedup_stream(spark, scratch, f"{scratch}/once")
    assert rows(once, "line_id", "total") == [(1, 10), (2, 15), (4, 12)]
    minimums = streams.sensor_window_min_stream(spark, scratch, f"{scratch}/windows")
    assert sorted(r["min_value"] for r in minimums.collect()) == [5.0, 7.0]
    counted = streams.running_word_count_stream(spark, scratch, f"{scratch}/words")
    assert rows(counted) == [(1, 0, "ka", 1), (1, 1, "lo", 1), (2, 0, "ka", 2), (3, 0, "lo", 2), (3, 1, "ka", 3)]
    sums = streams.rolling_sum_stream(spark, scratch, f"{scratch}/sums")
    assert rows(sums, "event_id", "total") == [(1, 4), (2, 10), (3, 9)]


@pytest.mark.parametrize("files_per_batch", [1, 3, 100])
def test_late_deliveries_count_at_their_place(spark, scratch, monkeypatch, files_per_batch):
    """Lines (made up for the test) delivered newest first, with a restart in
    between, give the results of lines delivered in order."""
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", files_per_batch)
    at = lambda i, seconds: (i, T0 + dt.timedelta(seconds=seconds))
    sales = [(*at(1, 0), "a,10,1"), (*at(2, 4), "b,5,2"), (*at(3, 50), "a,10,1"), (*at(4, 100), "c,100,3")]
    # The clock of line 2 runs ahead, which makes line 3 late.
    readings = [(*at(1, 0), "f", "probe,1000,5"), (*at(2, 1), "f", "probe,1100,7"), (*at(3, 2), "f", "probe,1001,1")]
    words = [(1, "f", 1, "ka lo"), (2, "f", 2, "ka"), (3, "f", 3, "lo ka")]
    events = [(i, "orderTag", value, T0 + dt.timedelta(seconds=i)) for i, value in ((1, 4), (2, 6), (3, -1))]
    tables = {"store_feed": (STORE_SCHEMA, sales), "sensor_feed": (SENSOR_SCHEMA, readings),
              "text_lines": (TEXT_SCHEMA, words), "tagged_events": (TAGGED_SCHEMA, events)}
    for part in (slice(2, None), slice(0, 2)):
        for name, (schema, data) in tables.items():
            for row in reversed(data[part]):
                land(spark, f"{scratch}/{name}.parquet", schema, [row])
        totals = streams.sales_running_total_stream(spark, scratch, f"{scratch}/totals")
        once = streams.sales_running_total_dedup_stream(spark, scratch, f"{scratch}/once")
        minimums = streams.sensor_window_min_stream(spark, scratch, f"{scratch}/windows")
        counted = streams.running_word_count_stream(spark, scratch, f"{scratch}/words")
        sums = streams.rolling_sum_stream(spark, scratch, f"{scratch}/sums")
    assert rows(totals, "line_id", "total") == [(1, 10), (2, 15), (3, 25), (4, 125)]
    assert rows(once, "line_id", "total") == [(1, 10), (2, 15), (4, 115)]
    assert rows(minimums, "window_start", "min_value") == [(1000, 5.0), (1100, 7.0)]
    assert rows(counted) == [(1, 0, "ka", 1), (1, 1, "lo", 1), (2, 0, "ka", 2), (3, 0, "lo", 2), (3, 1, "ka", 3)]
    assert rows(sums, "event_id", "total") == [(1, 4), (2, 10), (3, 9)]


def test_lost_results_stop_the_job(spark, scratch):
    from feedwork.streaming.batches import BatchTables

    tables = BatchTables(spark, scratch)
    tables.write(spark.createDataFrame([], "x long"), "out", 0)
    again = BatchTables(spark, scratch)
    again.write(spark.createDataFrame([(1,)], "x long"), "out", 1)
    assert rows(again.read_all("out", "x long")) == [(1,)]
    with pytest.raises(RuntimeError, match="lost"):
        BatchTables(spark, os.path.join(scratch, "elsewhere")).write(spark.createDataFrame([(1,)], "x long"), "out", 1)


def test_seconds_at_both_ends_of_64_bits(spark, scratch):
    first, last = -2**63, 2**63 - 1
    lines = [f"a,{first},1", "a,101,5", "a,102,4", f"a,{first},0", f"a,{last},2", "a,103,3", f"a,{last},1"]
    land(spark, f"{scratch}/sensor_feed.parquet", SENSOR_SCHEMA, sensor_rows(lines))
    got = streams.sensor_window_min_stream(spark, scratch, f"{scratch}/run")
    assert rows(got) == [("a", 100, 110, 4.0), ("a", last - 7, None, 1.0), ("a", None, None, 1.0)]
    every = sensors.sensor_window_min_batch(spark, scratch)
    assert rows(every) == [("a", 100, 110, 3.0), ("a", last - 7, None, 1.0), ("a", None, None, 0.0)]
    assert rows(sensors.sensor_late_lines(spark, scratch), "line_id") == [(4,), (6,)]
    assert rows(sensors.sensor_late_counts(spark, scratch)) == [("a", 2)]


def sensor_rows(readings, start=0):
    return [(start + i + 1, T0 + dt.timedelta(seconds=start + i), "f1", line) for i, line in enumerate(readings)]


TEXT_SCHEMA = "line_id bigint, path string, line_no int, line string"


TAGGED_SCHEMA = "event_id bigint, tag string, value int, emitted_at timestamp"


def test_state_is_kept_outside_the_heap_whatever_the_session_has(spark):
    from feedwork.streaming.batches import STATE_STORE, state_partitions

    old = spark.conf.get(STATE_STORE)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, default)
    try:
        with state_partitions(spark, 2):
            assert spark.conf.get(STATE_STORE).endswith("RocksDBStateStoreProvider")
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, old)


def test_a_large_backlog_gets_more_state_partitions(spark, scratch, monkeypatch):
    lines = [f"s{i},{100 + 20 * i},{i}" for i in range(30)]
    land(spark, f"{scratch}/sensor_feed.parquet", SENSOR_SCHEMA, sensor_rows(lines))
    few = streams.sensor_window_min_batched_watermark(spark, scratch, f"{scratch}/few")
    monkeypatch.setattr(streams, "STATE_ROWS", 3)
    many = streams.sensor_window_min_batched_watermark(spark, scratch, f"{scratch}/many")
    assert rows(many) == rows(few) and len(rows(few)) == 29
    merged = streams.sensor_window_min_merge(spark, scratch, f"{scratch}/merged")
    assert rows(merged, "sensor_id", "min_value") == sorted((f"s{i}", float(i)) for i in range(30))
    parts = lambda run: sum(name.isdigit() for name in os.listdir(f"{scratch}/{run}/_checkpoint/state/0"))
    assert (parts("few"), parts("many"), parts("merged")) == (spark.sparkContext.defaultParallelism, 10, 10)


def test_labelled_write(spark, scratch):
    from feedwork.sinks.labelled import write_table

    df = spark.createDataFrame([(1,)], "id long")
    path = write_table(df, os.path.join(scratch, "out"), label="oms order datasource")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("oms order datasource", 1)]


def test_upsert_log_compacts_by_itself(spark, scratch):
    from feedwork.streaming.batches import UpsertLog

    log = UpsertLog(spark, scratch, ["k"], "k string, v long", compact_every=2)
    for batch_id, data in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]):
        log(spark.createDataFrame(data, "k string, v long"), batch_id)
    assert log._snapshot()[0] == 2
    assert rows(log.table(), "k", "v") == [("a", 2), ("b", 4), ("c", 3)]


def test_replayed_batch_ignores_a_snapshot_that_covers_it(spark, scratch):
    from feedwork.streaming.batches import UpsertLog

    log = UpsertLog(spark, scratch, ["k"], "k string, v long", compact_every=1)
    log(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    log(spark.createDataFrame([("a", 5)], "k string, v long"), 1)   # compacts up to batch 1
    assert rows(log.table(upto=0), "k", "v") == [("a", 1)]
    assert rows(log.table(), "k", "v") == [("a", 5)]


def test_replayed_batch_replaces_only_its_own_rows(spark, scratch):
    from feedwork.streaming.batches import BatchTables

    tables = BatchTables(spark, scratch)
    tables.write(spark.createDataFrame([(1,), (2,)], "x long"), "out", 0)
    tables.write(spark.createDataFrame([(3,)], "x long"), "out", 1)
    # the same batch written again, as after a failure in the middle of it
    tables.write(spark.createDataFrame([(3,), (4,)], "x long"), "out", 1)
    assert rows(tables.read_all("out", "x long")) == [(1,), (2,), (3,), (4,)]
    assert tables.last_batch("out") == 1


def test_log_rows_span_snapshot_and_later_batches(spark, scratch):
    from feedwork.streaming.batches import UpsertLog

    log = UpsertLog(spark, scratch, ["seq"], "seq bigint", compact_every=2)
    for batch_id, seqs in enumerate([[5, 1], [9], [3, 7], [2]]):
        log(spark.createDataFrame([(s,) for s in seqs], "seq bigint"), batch_id)
    assert sorted(r["seq"] for r in log.rows().collect()) == [1, 2, 3, 5, 7, 9]
    assert sorted(r["seq"] for r in log.rows(upto=1).collect()) == [1, 5, 9]
    assert sorted(r["seq"] for r in log.rows().where("seq BETWEEN 2 AND 6").collect()) == [2, 3, 5]


def test_log_table_for_some_keys(spark, scratch):
    from feedwork.streaming.batches import UpsertLog

    log = UpsertLog(spark, scratch, ["k"], "k string, v long", compact_every=2)
    for batch_id, data in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        log(spark.createDataFrame(data, "k string, v long"), batch_id)
    wanted = spark.createDataFrame([("a",), ("c",), ("zz",)], "k string")
    assert rows(log.table(only=wanted), "k", "v") == [("a", 2), ("c", 3)]
