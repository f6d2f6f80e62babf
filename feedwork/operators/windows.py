"""Event-time operators: tumbling windows, watermarks and late lines.

Windows are epoch-aligned and half-open, ``[k*size, k*size + size)`` seconds;
negative seconds floor down. The watermark follows a per-line rule: after a
line arrives it is the largest event time seen so far
minus the delay, and a window closes once the watermark reaches its end.
A line is late when, at its arrival, its window has already closed, i.e. an
earlier line had ``ts_s >= window_start + size + delay``.

Seconds may be any 64-bit integers. A window edge that 64 bits can't hold is
null: the start of the very first window and the end of the very last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwork.functions.aggregates import has_nan
from feedwork.operators.running import Bucketing, running_aggregate

WINDOW_SECONDS = 10
WATERMARK_DELAY_SECONDS = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_s: Column | str, size: int = WINDOW_SECONDS) -> Column:
    """Start of the tumbling window holding ``ts_s`` (exact integer math)."""
    ts = _col(ts_s)
    return F.try_subtract(ts, F.pmod(ts, F.lit(size).cast("long")))


def window_partials(readings: DataFrame, key: str = "sensor_id", ts: str = "ts_s",
                    value: str = "value", size: int = WINDOW_SECONDS) -> DataFrame:
    """Per key and window: ``min_value`` (NaN ignored) and ``has_nan``.

    The two parts combine across batches and partitions, so they are the
    state of an incremental window minimum.
    """
    return (readings
            .groupBy(F.col(key).alias(key), window_start(ts, size).alias("window_start"))
            .agg(F.min(value).alias("min_value"), has_nan(value).alias("has_nan")))


def finish_window_min(partials: DataFrame, key: str = "sensor_id",
                      size: int = WINDOW_SECONDS) -> DataFrame:
    """Turn window partials into ``key, window_start, window_end, min_value``."""
    return partials.select(
        key, "window_start",
        F.try_add("window_start", F.lit(size)).alias("window_end"),
        F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(F.col("min_value")).alias("min_value"))


def tumbling_min(readings: DataFrame, key: str = "sensor_id", ts: str = "ts_s",
                 value: str = "value", size: int = WINDOW_SECONDS) -> DataFrame:
    """Minimum per key and tumbling window, NaN if any value is NaN.

    One partial/final hash aggregate: the map side reduces every window to
    one row per task before the shuffle, so a hot sensor costs no more shuffle
    than a quiet one.
    """
    return finish_window_min(window_partials(readings, key, ts, value, size), key, size)


def with_prior_max(readings: DataFrame, *, ts: str, order_by: list[Column | str],
                   bucket: Column | Bucketing, out: str = "prior_max_ts") -> DataFrame:
    """Add ``out``: the largest ``ts`` over rows strictly before each row in
    ``order_by`` order (null for the first row). Spread over buckets of the
    arrival order, so no single task sees the whole feed."""
    return running_aggregate(readings, ts, order_by=order_by, bucket=bucket,
                             how="max", include_current=False, out=out)


def late_flag(ts_s: Column | str, prior_max_ts: Column | str, size: int = WINDOW_SECONDS,
              delay: int = WATERMARK_DELAY_SECONDS) -> Column:
    """True when the row's window had closed before it arrived."""
    ts = _col(ts_s)
    closes = F.try_add(ts, F.lit(size + delay) - F.pmod(ts, F.lit(size).cast("long")))
    return F.coalesce(_col(prior_max_ts) >= closes, F.lit(False))
