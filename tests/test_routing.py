"""Tag routing, parity split, increment and rolling sums."""

from __future__ import annotations

import datetime as dt
import os

from feedwork.plans import tagged

from conftest import rows

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def write_tagged(spark, folder, data):
    """A tagged_events table of made-up values, one second apart."""
    rows_ = [(i + 1, tag, value, T0 + dt.timedelta(seconds=i)) for i, (tag, value) in enumerate(data)]
    spark.createDataFrame(rows_, "event_id long, tag string, value int, emitted_at timestamp").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, "tagged_events.parquet"))
    return folder


def test_routes(spark, scratch):
    write_tagged(spark, scratch, [("activityTag", 1), ("order", 2), ("customer", 3), ("ORDERTAG", 4),
                                  ("customerTag", 5), (None, 6), (" orderTag", 7)])
    got = rows(tagged.tag_routing(spark, scratch), "event_id", "route")
    assert got == [(1, "activity"), (4, "order"), (5, "customer")]
    unmatched = rows(tagged.tag_unmatched(spark, scratch, out_dir=os.path.join(scratch, "u")), "event_id")
    assert unmatched == [(2,), (3,), (6,), (7,)]
    counts = rows(tagged.route_counts(spark, scratch), "route", "events", "total")
    assert counts == [("activity", 1, 1), ("customer", 1, 5), ("order", 1, 4)]


def test_parity_increment_and_rolling_sum(spark, scratch):
    write_tagged(spark, scratch, [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", -3), ("a", 0), ("a", None),
                                  ("a", 2147483647)])
    parity = dict(rows(tagged.parity_counts(spark, scratch), "parity", "events"))
    assert parity == {"even": 3, "odd": 4}
    inc = dict(rows(tagged.increment(spark, scratch), "event_id", "value"))
    assert inc[1] == 2 and inc[7] is None and inc[8] == 2147483648
    rolling = rows(tagged.rolling_sum_batch(spark, scratch, rows_per_bucket=2), "event_id", "key", "total")
    assert [r[2] for r in rolling] == [1, 3, 6, 10, 7, 7, 7, 2147483654]
    assert {r[1] for r in rolling} == {1}


def test_rolling_sum_with_nulls(spark, scratch):
    write_tagged(spark, scratch, [("a", None), ("a", 5), ("a", None), ("a", 2)])
    assert [r[2] for r in rows(tagged.rolling_sum_batch(spark, scratch), "event_id", "key", "total")] == [0, 5, 5, 7]
