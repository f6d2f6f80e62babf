"""Streaming window minimums over the sensor feed.

Three forms:

* :func:`start_window_min_exact` drops late lines by the per-line watermark
  rule (a line is late when an earlier line had moved the watermark past its
  window's end), which Spark's built-in watermark can't state, as it only
  advances between micro-batches. The result doesn't depend on the order in
  which lines are delivered.
* :func:`start_window_min_watermark` is the plain Structured Streaming
  form: ``withWatermark`` + ``groupBy(window)`` in append mode, whose
  watermark advances between micro-batches.
* :func:`start_window_min_merge` keeps every window (late lines included) in
  Spark's state store and upserts changed windows per micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.aggregates import has_nan
from feedwork.operators.windows import (
    WATERMARK_DELAY_SECONDS,
    WINDOW_SECONDS,
    finish_window_min,
    late_flag,
    window_partials,
    window_start,
)
from feedwork.functions.lines import event_time
from feedwork.plans.sensors import bad_readings, valid_readings
from feedwork.sinks.labelled import write_stream
from feedwork.streaming.batches import BatchTables, UpsertLog, await_done, run_each_batch, state_partitions
from feedwork.streaming.running import SLOT_SECONDS, SlottedRows, run_slotted, time_slot

WINDOW_SCHEMA = "sensor_id string, window_start bigint, window_end bigint, min_value double"
QUARANTINE_SCHEMA = "line_id bigint, source_file string, line string"
PARTIAL_SCHEMA = "sensor_id string, window_start bigint, min_value double, has_nan boolean"


class ExactWindowMin:
    """The window minimum with late lines dropped by the per-line watermark.

    Whether a line is late depends on the lines that arrived before it, and
    these may be delivered after it. So each micro-batch keeps its readings
    and the newest event time of each slot of arrival (see
    :mod:`feedwork.streaming.running`); late lines and minimums follow from
    them, and a delivery that makes earlier lines late takes their readings
    back.
    """

    def __init__(self, spark: SparkSession, root: str, slot_seconds: int = SLOT_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = BatchTables(spark, root)
        self.windows: DataFrame | None = None
        self.readings = SlottedRows(
            spark, root, "line_id long, received_at timestamp, sensor_id string, ts_s long, value double",
            order_by=["received_at", "line_id"], slot=time_slot("received_at", slot_seconds), width=slot_seconds,
            prepare=self._valid, value="ts_s", how="max")

    def _valid(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self.tables.write(bad_readings(batch_df), "quarantine", batch_id)
        return valid_readings(batch_df)

    def flagged(self) -> DataFrame:
        """All readings so far with ``late``."""
        return self.readings.running("prior_max_ts", include_current=False).withColumn(
            "late", late_flag("ts_s", "prior_max_ts"))

    def write_windows(self) -> None:
        """Write the windows as they are now to a new folder in
        ``<root>/windows``, those that the watermark has closed apart from
        those still open."""
        newest = self.readings.slot_totals().agg(F.max("total")).first()[0]
        closes = F.try_add("window_start", F.lit(WINDOW_SECONDS + WATERMARK_DELAY_SECONDS))
        closed = F.coalesce(closes <= F.lit(newest).cast("long"), F.lit(False))
        path = f"{self.root}/windows/{uuid.uuid4().hex}"
        (finish_window_min(window_partials(self.flagged().where(~F.col("late")))).withColumn("closed", closed)
         .write.mode("errorifexists").partitionBy("closed").parquet(path))
        self.windows = self.spark.read.schema(f"{WINDOW_SCHEMA}, closed boolean").parquet(path)

    def closed_windows(self) -> DataFrame:
        return self.windows.where("closed").drop("closed")

    def open_windows(self) -> DataFrame:
        return self.windows.where("NOT closed").drop("closed")

    def result(self) -> DataFrame:
        """Closed windows and those still open."""
        return self.windows.drop("closed")

    def late_lines(self) -> DataFrame:
        """Every line dropped as late, with its window."""
        return self.flagged().where("late").select(
            "line_id", "sensor_id", "ts_s", window_start("ts_s").alias("window_start"))

    def late_counts(self) -> DataFrame:
        """Late lines per sensor."""
        return self.late_lines().groupBy("sensor_id").agg(F.count(F.lit(1)).alias("late_lines"))

    def quarantine(self) -> DataFrame:
        return self.tables.read_all("quarantine", QUARANTINE_SCHEMA)


def start_window_min_exact(spark: SparkSession, feed: DataFrame, root: str,
                           available_now: bool = True, processing_time: str | None = None,
                           slot_seconds: int = SLOT_SECONDS) -> ExactWindowMin:
    """Take in the feed and write the windows. With ``processing_time`` the
    job keeps running, and ``write_windows`` gives the windows at any time."""
    job = ExactWindowMin(spark, root, slot_seconds)
    run_slotted(feed, job.readings, f"{root}/_checkpoint", available_now, processing_time)
    job.write_windows()
    return job


def start_window_min_watermark(feed: DataFrame, root: str, available_now: bool = True,
                               processing_time: str | None = None, partitions: int | None = None):
    """Window minimum with Spark's own watermark (1 s), append mode: each
    window is written once the watermark passes its end.

    Few readings share a window, so they are dealt out before any are
    aggregated: what a task holds then depends on ``partitions`` alone, not on
    the size of the files it reads."""
    partitions = partitions or feed.sparkSession.sparkContext.defaultParallelism
    readings = valid_readings(feed).withColumn("event_time", event_time("ts_s"))
    windows = (readings.withWatermark("event_time", f"{WATERMARK_DELAY_SECONDS} seconds")
               .select("sensor_id", F.window("event_time", f"{WINDOW_SECONDS} seconds").alias("window"), "value")
               .repartition(partitions, "sensor_id", "window").groupBy("sensor_id", "window")
               .agg(F.min("value").alias("min_value"), has_nan("value").alias("has_nan")))
    out = windows.select(
        "sensor_id",
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(F.col("min_value")).alias("min_value"))
    with state_partitions(feed.sparkSession, partitions):
        query = write_stream(out, f"{root}/windows", f"{root}/_checkpoint", output_mode="append",
                             available_now=available_now, processing_time=processing_time)
    if available_now and processing_time is None:
        await_done(query)
    return query


class WindowUpserts(UpsertLog):
    """Changed window partials per micro-batch; the table is the newest
    partial per (sensor, window), finished into a minimum."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["sensor_id", "window_start"], PARTIAL_SCHEMA)

    def windows(self) -> DataFrame:
        return finish_window_min(self.table())


def start_window_min_merge(spark: SparkSession, feed: DataFrame, root: str,
                           available_now: bool = True, processing_time: str | None = None,
                           partitions: int | None = None) -> WindowUpserts:
    """Every window kept in the state store (no lateness cut-off); the
    windows a micro-batch changed are upserted. Bad lines are quarantined by
    a second query on the same feed. Readings are dealt out first, as in
    :func:`start_window_min_watermark`."""
    partitions = partitions or spark.sparkContext.defaultParallelism
    partials = window_partials(valid_readings(feed).repartition(partitions, "sensor_id", window_start("ts_s")))
    sink = WindowUpserts(spark, root)
    quarantine = write_stream(bad_readings(feed), f"{root}/quarantine", f"{root}/_checkpoint_quarantine",
                              available_now=available_now, processing_time=processing_time)
    with state_partitions(spark, partitions):
        query = run_each_batch(partials, sink, f"{root}/_checkpoint", available_now, processing_time,
                               output_mode="update")
    if available_now and processing_time is None:
        await_done(query)
        await_done(quarantine)
    return sink
