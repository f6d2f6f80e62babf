"""The two-phase running aggregate against a brute-force computation."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from feedwork.operators.running import range_buckets, running_aggregate


def brute_force(rows, how, include_current):
    """Running aggregate by sorting each key's rows in plain Python."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1], r[2]))
        acc = 0 if how == "sum" else None
        for r in group:
            v = r[3]
            if include_current:
                if how == "sum":
                    acc += v or 0
                elif v is not None:
                    acc = v if acc is None else max(acc, v)
                out[r[2]] = acc
            else:
                out[r[2]] = acc
                if how == "sum":
                    acc += v or 0
                elif v is not None:
                    acc = v if acc is None else max(acc, v)
    return out


def make_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot key holding about a third of the rows
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 6)}"
        order = rnd.randint(-50, 400)
        value = None if rnd.random() < 0.1 else rnd.randint(-1000, 1000)
        rows.append((key, order, i, value))
    return rows


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 100, 10_000])
@pytest.mark.parametrize("how,include_current", [("sum", True), ("max", True), ("max", False)])
def test_matches_brute_force_at_any_bucket_width(spark, rows_per_bucket, how, include_current):
    rows = make_rows(400, seed=rows_per_bucket)
    df = spark.createDataFrame(rows, "k string, o long, id long, v int")
    buckets = range_buckets(df, F.col("o"), rows_per_bucket)
    got = running_aggregate(df, "v", order_by=["o", "id"], bucket=buckets.bucket(F.col("o")),
                            partition_by=["k"], how=how, include_current=include_current)
    result = {r["id"]: r["total"] for r in got.select("id", "total").collect()}
    assert result == brute_force(rows, how, include_current)


def test_global_running_sum_without_key(spark):
    rows = [("_", i % 13, i, i - 20) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o long, id long, v int").drop("k")
    buckets = range_buckets(df, F.col("o"), 5)
    got = running_aggregate(df, "v", order_by=["o", "id"], bucket=buckets.bucket(F.col("o")))
    result = {r["id"]: r["total"] for r in got.collect()}
    assert result == brute_force(rows, "sum", True)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, o long, id long, v int")
    buckets = range_buckets(df, F.col("o"), 5)
    got = running_aggregate(df, "v", order_by=["o", "id"], bucket=buckets.bucket(F.col("o")), partition_by=["k"])
    assert got.count() == 0


def test_hot_key_is_spread_over_buckets(spark):
    df = spark.range(0, 2000).select(F.lit("total").alias("k"), F.col("id").alias("o"), F.lit(1).alias("v"))
    buckets = range_buckets(df, F.col("o"), 100)
    assert buckets.count >= 20
    plan = running_aggregate(df, "v", order_by=["o"], bucket=buckets.bucket(F.col("o")),
                             partition_by=["k"])._jdf.queryExecution().executedPlan().toString()
    # the per-row window is partitioned by bucket, not by the one key alone
    assert re.search(r"Exchange hashpartitioning\([^)]*__bucket", plan), plan


def test_buckets_stay_even_with_outliers_and_bursts(spark):
    # most rows in a narrow burst, plus a few huge outliers
    values = list(range(0, 10_000)) + [10**18, 10**18 + 5, -(10**17)]
    df = spark.createDataFrame([(v,) for v in values], "o long")
    buckets = range_buckets(df, F.col("o"), 500)
    sizes = [r["n"] for r in df.groupBy(buckets.bucket(F.col("o")).alias("b")).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 2 * 500
    ordered = [r["b"] for r in df.select("o", buckets.bucket(F.col("o")).alias("b")).orderBy("o").collect()]
    assert ordered == sorted(ordered)
    assert all(0 <= b < buckets.count for b in ordered)


@pytest.mark.parametrize("how,include_current", [("sum", True), ("max", False)])
def test_nested_prefix_over_many_buckets(spark, how, include_current):
    rows = make_rows(300, seed=7)
    df = spark.createDataFrame(rows, "k string, o long, id long, v int")
    buckets = range_buckets(df, F.col("o"), 2)
    assert buckets.count > 4
    got = running_aggregate(df, "v", order_by=["o", "id"], bucket=buckets.bucket(F.col("o")),
                            partition_by=["k"], how=how, include_current=include_current,
                            bucket_count=buckets.count, prefix_fanout=2)
    result = {r["id"]: r["total"] for r in got.select("id", "total").collect()}
    assert result == brute_force(rows, how, include_current)


def test_null_order_values_come_first(spark):
    rows = [("k", None, 1, 5), ("k", 3, 2, 1), ("k", None, 3, 2), ("k", 1, 4, 10)]
    df = spark.createDataFrame(rows, "k string, o long, id long, v int")
    buckets = range_buckets(df, F.col("o"), 1)
    got = running_aggregate(df, "v", order_by=[F.col("o").asc_nulls_first(), "id"],
                            bucket=buckets.bucketing(F.col("o")), partition_by=["k"])
    assert {r["id"]: r["total"] for r in got.collect()} == {1: 5, 3: 7, 4: 17, 2: 18}
