"""Properties: a stream cut into any deliveries gives the batch result, the
last running value equals the grouped total, routes are disjoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from hypothesis import strategies as st

from feedwork.plans import tagged

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "line_id bigint, received_at timestamp, line string"

amounts = st.one_of(st.integers(-2**31, 2**31 - 1).map(str), st.sampled_from(["", "1.0", " 5", "+7", "abc"]))
sale_lines = st.tuples(st.sampled_from(["ST-1", "ST-2", "st-1 "]), amounts,
                       st.one_of(st.none(), st.integers(1, 50).map(str))).map(
    lambda t: ",".join(x for x in t if x is not None))


def test_routes_are_disjoint_and_cover_the_matches(spark):
    folder = tempfile.mkdtemp(prefix="feedwork-routes-")
    tags = ["activityTag", "ORDERTAG", "customertag", "order", None, "", "promoTag", "actıvityTag"]
    rows = [(i, tags[i % len(tags)], i, T0) for i in range(200)]
    spark.createDataFrame(rows, "event_id long, tag string, value int, emitted_at timestamp").write.parquet(
        os.path.join(folder, "tagged_events.parquet"))
    routed = tagged.tag_routing(spark, folder)
    unmatched = tagged.tag_unmatched(spark, folder, out_dir=os.path.join(folder, "u"))
    assert routed.count() + unmatched.count() == 200
    assert routed.select("event_id").intersect(unmatched.select("event_id")).count() == 0


SENSOR_SCHEMA = "line_id bigint, received_at timestamp, source_file string, line string"
readings = st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(95, 140),
                     st.sampled_from(["1.5", "-2", "NaN", "0", "x"])).map(lambda t: f"{t[0]},{t[1]},{t[2]}")
