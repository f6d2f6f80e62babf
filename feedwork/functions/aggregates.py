"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_nan(value: Column | str) -> Column:
    """Aggregate: true when any value of the group is NaN."""
    return F.max(F.isnan(_col(value)).cast("int")) == F.lit(1)


def nan_min(value: Column | str) -> Column:
    """Aggregate minimum that is NaN when any value of the group is NaN.

    Spark orders NaN above every number, so its ``min`` skips NaN unless all
    values are NaN; a minimum that propagates NaN needs the extra flag. Both
    parts combine map-side, so the aggregate stays a partial/final pair.
    """
    v = _col(value)
    return F.when(has_nan(v), F.lit(float("nan"))).otherwise(F.min(v))


def merge_nan_min(min_value: Column | str, nan_flag: Column | str) -> Column:
    """Combine per-part minimums and NaN flags into a NaN-aware minimum."""
    return (F.when(F.max(_col(nan_flag).cast("int")) == F.lit(1), F.lit(float("nan")))
            .otherwise(F.min(_col(min_value))))
