"""Running (cumulative) aggregates that do not put a hot key in one task.

A running total over ``Window.partitionBy(key).orderBy(order)`` sends every
row of a key to one task; with a constant key (one shared sales total) that
is the whole table. Here the order is cut into buckets by a monotone function
of the leading order column and the aggregate is computed in two phases:

1. total each ``(key, bucket)`` with a partial/final aggregate (tiny output);
2. take the exclusive prefix of those totals over the buckets of each key —
   a window over the small bucket table, not over the data;
3. compute the running aggregate inside each ``(key, bucket)`` with a window
   partitioned by key *and* bucket, so a hot key is spread over many tasks;
4. join the prefix back on ``(key, bucket)`` and combine.

The data is shuffled once (step 3). The bucket totals are aggregated from
the windowed rows, which already sit in their (key, bucket) partitions, so
that aggregate adds no exchange and both sides of the final join read the
same shuffle; the join either reuses that partitioning or, when AQE
measures the bucket table as small, broadcasts it.
Buckets are derived from the data (min, max, count and approximate
quantiles of the leading order column, one aggregate), aiming at
``rows_per_bucket`` rows each.
The result does not depend on the bucket width.

Partition keys must not be null.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000

_B = "__bucket"
_V = "__value"
_T = "__bucket_total"
_P = "__before_bucket"
_I = "__in_bucket"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class RangeBuckets:
    """Monotone buckets over a long column.

    The column's range is cut at approximate quantiles into up to
    ``COARSE_RANGES`` coarse ranges, and each coarse range into ``per_range``
    equal-width buckets. Quantile cuts keep buckets even when values are
    bursty or a few outliers stretch the range; a value repeated in a third
    of all rows still lands in one bucket, as all rows with one order value
    must. The bucket id is a small binary CASE tree plus one division.
    """

    bounds: tuple[int, ...]
    widths: tuple[float, ...]
    per_range: int

    @property
    def count(self) -> int:
        """An upper bound on the bucket ids (ids are 0 .. count - 1)."""
        return max(1, (len(self.bounds) - 1) * self.per_range)

    def _range_of(self, x: Column, lo: int, hi: int) -> Column:
        # index of the coarse range holding x among ranges lo..hi
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(self.bounds[mid]), self._range_of(x, lo, mid - 1)).otherwise(
            self._range_of(x, mid, hi))

    def bucketing(self, number: Column) -> Bucketing:
        """The bucket column of ``number`` together with the bucket count."""
        return Bucketing(self.bucket(number), self.count)

    def bucket(self, number: Column) -> Column:
        """Bucket id of ``number``; a null gets bucket -1, before all others,
        as ascending order puts nulls first."""
        if len(self.bounds) < 2:
            return F.when(number.isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long")
        ranges = len(self.bounds) - 1
        idx = self._range_of(number, 0, ranges - 1)
        starts = F.array(*[F.lit(float(b)) for b in self.bounds[:-1]])
        widths = F.array(*[F.lit(w) for w in self.widths])
        # Double arithmetic cannot overflow and stays monotone.
        offset = (number.cast("double") - F.element_at(starts, idx + 1)) / F.element_at(widths, idx + 1)
        inner = F.least(F.greatest(F.floor(offset), F.lit(0)), F.lit(self.per_range - 1))
        return F.when(number.isNull(), F.lit(-1)).otherwise(idx * F.lit(self.per_range) + inner).cast("long")


class Bucketing(NamedTuple):
    """A bucket column and an upper bound on its ids."""

    column: Column
    count: int


COARSE_RANGES = 64
QUANTILE_ACCURACY = 10_000


def range_buckets(df: DataFrame, number: Column,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> RangeBuckets:
    """Measure ``number`` (one aggregate: min, max, count and approximate
    quantiles) and size buckets of about ``rows_per_bucket`` rows. Only a
    few dozen scalars reach the driver."""
    probs = [i / COARSE_RANGES for i in range(1, COARSE_RANGES)]
    row = df.select(number.alias("n")).agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("n").alias("c"),
        F.percentile_approx("n", probs, QUANTILE_ACCURACY).alias("q")).first()
    lo, hi, c = row["lo"], row["hi"], row["c"]
    if lo is None or c == 0:
        return RangeBuckets((0,), (), 1)
    n_buckets = max(1, math.ceil(c / max(1, rows_per_bucket)))
    inner = sorted({q for q in (row["q"] or []) if q is not None and lo < q <= hi})
    if n_buckets <= len(inner):
        # fewer buckets than quantile cuts: keep evenly spaced cuts only
        inner = sorted({inner[(i * len(inner)) // n_buckets] for i in range(1, n_buckets)})
    cuts = [lo, *inner, hi + 1]
    ranges = len(cuts) - 1
    per_range = max(1, math.ceil(n_buckets / ranges))
    widths = tuple(float(max(1, math.ceil((cuts[i + 1] - cuts[i]) / per_range))) for i in range(ranges))
    return RangeBuckets(tuple(cuts), widths, per_range)


_AGGS = {
    "sum": (F.sum, lambda before, inner: F.coalesce(before, F.lit(0)) + F.coalesce(inner, F.lit(0))),
    "max": (F.max, lambda before, inner: F.greatest(before, inner)),
}


PREFIX_FANOUT = 1024


def running_aggregate(df: DataFrame, value: Column | str, *, order_by: list[Column | str],
                      bucket: Column | Bucketing, partition_by: list[str] | tuple[str, ...] = (),
                      how: str = "sum", include_current: bool = True,
                      out: str = "total", bucket_count: int | None = None,
                      prefix_fanout: int = PREFIX_FANOUT, bucket_totals: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: the running ``how`` ("sum" or "max") of ``value``
    over rows of the same ``partition_by`` key in ``order_by`` order, up to and
    including the row (or strictly before it when ``include_current`` is
    false).

    ``bucket`` must be non-decreasing in ``order_by`` order (a monotone
    function of the leading order column). For "sum" the result counts a null
    value as 0 and is 0 before the first row; for "max" it is null before the
    first non-null value.

    ``bucket_count`` (an upper bound on the bucket ids; taken from
    ``bucket`` when it is a :class:`Bucketing`) lets the prefix over bucket
    totals scale too: with
    more than ``prefix_fanout`` buckets, that prefix is itself computed by
    this operator over groups of ``prefix_fanout`` buckets instead of one
    window over all buckets of a key.

    ``bucket_totals`` gives the total of every ``(key, bucket)`` where it is
    already known: the key columns, ``bucket`` and ``total``.
    """
    agg, combine = _AGGS[how]
    if isinstance(bucket, Bucketing):
        bucket, bucket_count = bucket.column, bucket.count
    keys = list(partition_by)
    data = df.withColumn(_B, bucket).withColumn(_V, _col(value))

    last = 0 if include_current else -1
    within = Window.partitionBy(*keys, _B).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, last)
    inner = data.withColumn(_I, agg(_V).over(within))

    # Bucket totals come from the windowed rows, which are already
    # partitioned by (key, bucket): the aggregate needs no new exchange, and
    # both branches read the same shuffle, so the input is scanned once.
    if bucket_totals is None:
        totals = inner.groupBy(*keys, _B).agg(agg(_V).alias(_T))
    else:
        totals = bucket_totals.select(*keys, F.col("bucket").alias(_B), F.col("total").alias(_T))
    key_aliases = [f"__key{i}" for i in range(len(keys))]
    if bucket_count is not None and bucket_count > prefix_fanout:
        # Many buckets: their prefix is a running aggregate of its own, over
        # groups of buckets, so no single task holds all buckets of a key.
        level = totals.select(*keys, F.col(_B).alias("__b"), F.col(_T).alias("__t"))
        group = F.floor(F.col("__b") / F.lit(prefix_fanout)).cast("long")
        nested = running_aggregate(level, "__t", order_by=["__b"], bucket=group, partition_by=keys,
                                   how=how, include_current=False, out="__prefix",
                                   bucket_count=-(-bucket_count // prefix_fanout),
                                   prefix_fanout=prefix_fanout)
        prefix = nested.select(*[F.col(k).alias(a) for k, a in zip(keys, key_aliases)],
                               F.col("__b").alias(_B + "_p"), F.col("__prefix").alias(_P))
    else:
        before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        prefix = totals.select(
            *[F.col(k).alias(a) for k, a in zip(keys, key_aliases)],
            F.col(_B).alias(_B + "_p"),
            agg(_T).over(before).alias(_P))

    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, key_aliases)] + [F.col(_B) == F.col(_B + "_p")]
    joined = inner.join(prefix, on=cond, how="inner")
    return (joined.withColumn(out, combine(F.col(_P), F.col(_I)))
            .drop(_B, _V, _I, _P, _B + "_p", *key_aliases))
