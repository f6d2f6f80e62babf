"""A job that keeps running while new lines land.

The other stream jobs take what is there and stop. This one looks for new
files at an interval until it is told to stop, and its current result can be
read at any time, also by another session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwork.functions.lines import sale_amount, sale_is_valid
from feedwork.plans.sales import bad_sales
from feedwork.sinks.labelled import write_stream
from feedwork.streaming.jobs import LatestSnapshot
from feedwork.streaming.batches import run_each_batch, state_partitions

INTERVAL = "1 second"
HOUR_US = 3_600_000_000
HOURS_SCHEMA = "hour_us bigint, lines bigint, total bigint"


def sales_by_hour(feed: DataFrame) -> DataFrame:
    """Valid lines and their sum for each UTC hour in which any line came in."""
    us = F.unix_micros("received_at")
    amount = F.when(sale_is_valid("line"), sale_amount("line"))
    return feed.groupBy((us - F.pmod(us, F.lit(HOUR_US))).alias("hour_us")).agg(
        F.count(amount).alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias("total"))


def kept_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours kept in ``root``, as of the last finished micro-batch."""
    latest = LatestSnapshot(spark, root, HOURS_SCHEMA).table()
    return latest if latest is not None else spark.createDataFrame([], HOURS_SCHEMA)


def current_sales_total(spark: SparkSession, root: str) -> DataFrame:
    """The total kept in ``root``, as of the last finished micro-batch: one
    row with ``key``, ``total`` and ``lines``."""
    sums = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "lines"))
    return kept_hours(spark, root).agg(*sums).select(F.lit("total").alias("key"), "total", "lines")


def hourly_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """The total at the end of each hour in which any line came in:
    ``hour_start``, ``lines`` and ``total``."""
    so_far = Window.orderBy("hour_us").rowsBetween(Window.unboundedPreceding, 0)
    return kept_hours(spark, root).select(
        F.timestamp_micros("hour_us").alias("hour_start"), *(F.sum(c).over(so_far).alias(c) for c in ("lines", "total")))


class LiveSalesTotal:
    """The shared sales total, kept up to date until :meth:`stop`.

    Its state is one row for each hour, checkpointed in ``root``: a job started
    again there goes on without counting a line twice. So the total at the end of
    every hour is known however many hours a micro-batch takes in. Lines that
    don't parse go to ``<root>/quarantine``.
    """

    def __init__(self, spark: SparkSession, feed: DataFrame, root: str, interval: str = INTERVAL,
                 partitions: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        with state_partitions(spark, partitions):
            total = run_each_batch(sales_by_hour(feed), LatestSnapshot(spark, self.root, HOURS_SCHEMA),
                                   f"{self.root}/_checkpoint", processing_time=interval, output_mode="complete")
        bad = write_stream(bad_sales(feed), f"{self.root}/quarantine", f"{self.root}/_checkpoint_quarantine",
                           processing_time=interval)
        self.queries = [total, bad]

    def total(self) -> DataFrame:
        """The current total."""
        return current_sales_total(self.spark, self.root)

    def hourly_totals(self) -> DataFrame:
        """The total at the end of each hour so far."""
        return hourly_sales_totals(self.spark, self.root)

    def catch_up(self) -> None:
        """Wait until everything that has landed so far is counted."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, seconds: float) -> bool:
        """Wait for so long at most; true once the job has stopped. An error
        that stopped it is raised here."""
        return any([query.awaitTermination(limit) for query, limit in zip(self.queries, (seconds, 0.001))])

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
