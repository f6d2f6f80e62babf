"""Column expressions: tokens, line parsing, case-blind matching, NaN min."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedwork.functions.aggregates import nan_min
from feedwork.functions.casefold import equals_ignore_case, python_equals_ignore_case
from feedwork.functions.lines import parse_reading, parse_sale

TOKEN_CASES = [
    ("a b ", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("\t", ["\t"]),
    (None, None),
]


SALE_CASES = [
    ("south,20,2", ("south", 20, 2)),
    ("north,-5,3", ("north", -5, 3)),
    ("north,2147483647,4", ("north", 2147483647, 4)),
    ("n,-2147483648", ("n", -2147483648, None)),
    ("n,+5,7", ("n", 5, 7)),
    ("n,5,abc", ("n", 5, None)),
    ("n,5,9,refund;note=void", ("n", 5, 9)),
    ("n,5,", ("n", 5, None)),
    (",5,1", ("", 5, 1)),
    ("n,5,99999999999999999999", ("n", 5, None)),
    ("n", None),
    ("n,", None),
    ("n,,3", None),
    ("n,1.0,3", None),
    ("n,12.50,3", None),
    ("n,abc,3", None),
    ("n,2147483648,3", None),
    ("n, 12,3", None),
    ("n,12 ,3", None),
    ("", None),
]


def test_parse_sale(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(SALE_CASES)], "i int, line string")
    got = {r["i"]: r["s"] for r in df.select("i", parse_sale("line").alias("s")).collect()}
    for i, (line, want) in enumerate(SALE_CASES):
        s = got[i]
        if want is None:
            assert not s["valid"], line
        else:
            assert s["valid"], line
            assert (s["store"], s["amount"], s["seq"]) == want, line


READING_CASES = [
    ("tmp-1,1772409600,20.0", ("tmp-1", 1772409600, 20.0)),
    ("TMP-1,-5,-1.5", ("TMP-1", -5, -1.5)),
    ("tmp-küche-1,10,0.3", ("tmp-küche-1", 10, 0.3)),
    ("s,10,215e-1", ("s", 10, 21.5)),
    ("s,10, 6.8 ", ("s", 10, 6.8)),
    ("s,10,-1.8\r", ("s", 10, -1.8)),
    ("s,10,NaN", ("s", 10, float("nan"))),
    ("s,10,-Infinity", ("s", 10, float("-inf"))),
    ("s,10,22.8,ok", ("s", 10, 22.8)),
    ("s,10,.5", ("s", 10, 0.5)),
    ("s,+10,5.", ("s", 10, 5.0)),
    ("s,10", None),
    ("s,10,", None),
    ("s,10,,x", None),
    ("s,10, ", None),
    ("s,10,n/a", None),
    ("s,10,nan", None),
    ("s,10.5,1.0", None),
    ("s, 10,1.0", None),
    ("sensor_id,epoch_s,value", None),
    ("s,99999999999999999999,1.0", None),
    ("s,10,1e", None),
    ("s,10,0x1p3", None),
    ("", None),
]


def test_parse_reading(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(READING_CASES)], "i int, line string")
    got = {r["i"]: r["s"] for r in df.select("i", parse_reading("line").alias("s")).collect()}
    for i, (line, want) in enumerate(READING_CASES):
        s = got[i]
        if want is None:
            assert not s["valid"], line
            continue
        assert s["valid"], line
        assert (s["sensor_id"], s["ts_s"]) == want[:2], line
        if math.isnan(want[2]):
            assert math.isnan(s["value"]), line
        else:
            assert s["value"] == pytest.approx(want[2]), line


# Tags below include look-alike characters on purpose: a dotless i, a
# full-width o, a zero-width space and a Kelvin sign.
TAG_CASES = [
    ("activityTag", "activityTag", True),
    ("ACTIVITYTAG", "activityTag", True),
    ("actıvityTag", "activityTag", True),
    ("actİvityTag", "activityTag", True),
    ("ｏrderTag", "orderTag", False),
    ("customerTag​", "customerTag", False),
    (" orderTag", "orderTag", False),
    ("orderTag ", "orderTag", False),
    ("order", "orderTag", False),
    ("", "orderTag", False),
    ("K", "k", True),
    ("straße", "STRASSE", False),
]


def test_equals_ignore_case_matches_the_character_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TAG_CASES)], "i int, tag string")
    for i, (tag, name, want) in enumerate(TAG_CASES):
        got = df.where(F.col("i") == i).select(equals_ignore_case("tag", name).alias("m")).first()["m"]
        assert got is want, (tag, name)
        assert python_equals_ignore_case(tag, name) is want, (tag, name)
    null = spark.createDataFrame([(None,)], "tag string")
    assert null.select(equals_ignore_case("tag", "orderTag").alias("m")).first()["m"] is None


def test_nan_min(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 2.0), ("b", -1.0), ("c", -0.0), ("c", 0.0)],
                               "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(nan_min("v").alias("m")).collect()}
    assert math.isnan(got["a"])
    assert got["b"] == -1.0
    assert got["c"] == 0.0


def test_event_times_beyond_the_range_are_null(spark):
    from feedwork.functions.lines import event_time

    seconds = spark.createDataFrame([(0,), (99999999999999,), (9223372036854775807,), (-9223372036854775808,)], "s long")
    assert [r[0] for r in seconds.select(event_time("s").isNull()).collect()] == [False, True, True, True]
