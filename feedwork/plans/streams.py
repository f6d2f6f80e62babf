"""Stream jobs over the tables of a folder, each table read as a file
stream. Every call takes a run folder (a fresh one under the session's
checkpoint folder by default); calling again with the same folder resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwork.session import new_run_dir
from feedwork.sources.tables import read_table, stream_table
from feedwork.streaming import jobs
from feedwork.streaming.windows import (
    start_window_min_exact,
    start_window_min_merge,
    start_window_min_watermark,
)


# Files taken per micro-batch: a backlog of landed files is worked off in
# batches of this size. No result depends on how files fall into batches.
FILES_PER_TRIGGER = 1000
# A task that keeps state aggregates the new rows of its partition in memory, so
# a first backlog is dealt to partitions of about so many rows.
STATE_ROWS = 500_000


def _run_dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_table(spark, tables_dir, name, max_files_per_trigger=FILES_PER_TRIGGER)


def _state_partitions(spark: SparkSession, tables_dir: str, name: str) -> int:
    """State partitions for a table of the size it has now: the cluster's cores,
    or more for a large one. A resumed job keeps those it began with."""
    rows = read_table(spark, tables_dir, name).count()
    return max(spark.sparkContext.defaultParallelism, -(-rows // STATE_ROWS))


def sensor_feed_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the sensor feed exactly once; returns the landed table."""
    feed = _stream(spark, tables_dir, "sensor_feed")
    return jobs.start_landing(spark, feed, _run_dir(spark, "sensor_feed_ingest", run_dir),
                              ["line_id", "received_at", "source_file", "line"])


def store_feed_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the sales feed exactly once; returns the landed table."""
    feed = _stream(spark, tables_dir, "store_feed")
    return jobs.start_landing(spark, feed, _run_dir(spark, "store_feed_ingest", run_dir),
                              ["line_id", "received_at", "line"])


def sales_running_total_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Shared running sales total after every valid line, as a stream."""
    feed = _stream(spark, tables_dir, "store_feed")
    return jobs.start_sales_running_total(spark, feed, _run_dir(spark, "sales_running_total", run_dir))


def sales_running_total_dedup_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Shared running total counting each sale once, as a stream."""
    feed = _stream(spark, tables_dir, "store_feed")
    return jobs.start_sales_running_total_dedup(
        spark, feed, _run_dir(spark, "sales_running_total_dedup", run_dir))


def sales_total_latest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The latest shared total and line count, kept by a streaming aggregate."""
    feed = _stream(spark, tables_dir, "store_feed")
    return jobs.start_sales_total_latest(spark, feed, _run_dir(spark, "sales_total_latest", run_dir))


def sensor_window_min_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Window minimum with late lines dropped by the per-line watermark."""
    feed = _stream(spark, tables_dir, "sensor_feed")
    job = start_window_min_exact(spark, feed, _run_dir(spark, "sensor_window_min_stream", run_dir))
    return job.result()


def sensor_window_min_batched_watermark(spark: SparkSession, tables_dir: str,
                                        run_dir: str | None = None) -> DataFrame:
    """Window minimum with Spark's micro-batch watermark (closed windows)."""
    feed = _stream(spark, tables_dir, "sensor_feed")
    root = _run_dir(spark, "sensor_window_min_batched_watermark", run_dir)
    start_window_min_watermark(feed, root, partitions=_state_partitions(spark, tables_dir, "sensor_feed"))
    return spark.read.schema(
        "sensor_id string, window_start bigint, window_end bigint, min_value double"
    ).parquet(f"{root}/windows")


def sensor_window_min_merge(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Window minimums upserted as readings arrive, late ones included."""
    feed = _stream(spark, tables_dir, "sensor_feed")
    return start_window_min_merge(spark, feed, _run_dir(spark, "sensor_window_min_merge", run_dir),
                                  partitions=_state_partitions(spark, tables_dir, "sensor_feed")).windows()


def running_word_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every token with its word's count so far, as a stream."""
    lines = _stream(spark, tables_dir, "text_lines")
    return jobs.start_running_word_count(spark, lines, _run_dir(spark, "running_word_count", run_dir))


def word_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current word counts kept by a streaming aggregate."""
    lines = _stream(spark, tables_dir, "text_lines")
    return jobs.start_word_count(spark, lines, _run_dir(spark, "word_count_stream", run_dir),
                                 partitions=_state_partitions(spark, tables_dir, "text_lines"))


def rolling_sum_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rolling sum of tagged values under key 1, as a stream."""
    events = _stream(spark, tables_dir, "tagged_events")
    return jobs.start_rolling_sum(spark, events, _run_dir(spark, "rolling_sum", run_dir))


def tag_routing_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tagged events routed by tag, written one folder per route."""
    events = _stream(spark, tables_dir, "tagged_events")
    return jobs.start_tag_routing(spark, events, _run_dir(spark, "tag_routing", run_dir))


def parity_split_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Main, even and odd outputs of the tagged values, as a stream."""
    events = _stream(spark, tables_dir, "tagged_events")
    return jobs.start_parity_split(spark, events, _run_dir(spark, "parity_split", run_dir))


def tagged_dedup_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tagged events with re-deliveries dropped, as a stream."""
    events = _stream(spark, tables_dir, "tagged_events")
    return jobs.start_tagged_dedup(spark, events, _run_dir(spark, "tagged_dedup", run_dir),
                                   partitions=_state_partitions(spark, tables_dir, "tagged_events"))
