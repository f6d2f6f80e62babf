"""Jobs over tagged values (``tagged_events``: event_id, tag, value,
emitted_at). Rows with the same ``event_id`` are re-delivered copies.

Routing and parity are per-row columns, so they cost no shuffle; outputs
are written in one pass partitioned by route. Running sums use the
two-phase running aggregate, so the constant key of the rolling sum does not
put the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.casefold import case_variants
from feedwork.operators.routing import TAG_ROUTES, parity_label, route_by_tag, routed, unrouted
from feedwork.operators.running import DEFAULT_ROWS_PER_BUCKET, range_buckets, running_aggregate
from feedwork.session import new_run_dir
from feedwork.sinks.labelled import write_table
from feedwork.sources.tables import read_table

TAGGED = "tagged_events"
EMIT_ORDER = ["emitted_at", "event_id"]
# The computed key of the rolling sum: every value gets the same key.
ROLLING_KEY = 1


def tagged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAGGED)


def emit_bucket(df: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
    micros = F.unix_micros(F.col("emitted_at"))
    return range_buckets(df, micros, rows_per_bucket).bucketing(micros)


def rolling_sum(df: DataFrame, partition_by: list[str] | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``total``: running sum of ``value`` (null as 0) in emit order."""
    return running_aggregate(df, F.coalesce(F.col("value").cast("bigint"), F.lit(0).cast("bigint")),
                             order_by=EMIT_ORDER, bucket=emit_bucket(df, rows_per_bucket),
                             partition_by=partition_by or [], how="sum", out="total")


# --------------------------------------------------------------------------
# Jobs


def tag_routing(spark: SparkSession, tables_dir: str, routes: dict[str, str] | None = None) -> DataFrame:
    """Tagged events that some route takes, with their ``route``."""
    return routed(route_by_tag(tagged_table(spark, tables_dir), "tag", routes or TAG_ROUTES)).select(
        "event_id", "tag", "value", "route")


def tag_unmatched(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events that no route takes, written to their own output for audit."""
    rows = unrouted(route_by_tag(tagged_table(spark, tables_dir))).select("event_id", "tag", "value")
    out = out_dir or new_run_dir(spark, "tag_unmatched")
    write_table(rows, f"{out}/unmatched")
    return spark.read.parquet(f"{out}/unmatched")


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and total value (null as 0) per route that receives any."""
    rows = routed(route_by_tag(tagged_table(spark, tables_dir)))
    return rows.groupBy("route").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.coalesce(F.col("value").cast("bigint"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("total"))


def route_running_sum(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rolling sum of values within each route, in emit order."""
    rows = routed(route_by_tag(tagged_table(spark, tables_dir)))
    return rolling_sum(rows, ["route"], rows_per_bucket).select("event_id", "route", "total")


def parity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of non-null values per parity."""
    rows = tagged_table(spark, tables_dir).where(F.col("value").isNotNull())
    return (rows.groupBy(parity_label("value").alias("parity"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").cast("bigint").alias("total")))


def increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value plus one, widened to 64 bits; null stays null."""
    return tagged_table(spark, tables_dir).select(
        "event_id", (F.col("value").cast("bigint") + F.lit(1)).alias("value"))


def rolling_sum_batch(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rolling sum of all values under the computed key 1, in emit order."""
    rows = tagged_table(spark, tables_dir)
    return rolling_sum(rows, None, rows_per_bucket).select(
        "event_id", F.lit(ROLLING_KEY).alias("key"), "total")


def tagged_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id. Copies are identical, so any one is the event;
    ``dropDuplicates`` keeps the first per key with a partial/final
    aggregate, so copies are removed before the shuffle."""
    return tagged_table(spark, tables_dir).dropDuplicates(["event_id"]).select(
        "event_id", "tag", "value", "emitted_at")


# Route names for events whose type stands in for the tag, and their routes.
EVENT_TYPE_ROUTES = {"CLICK": "activity", "Purchase": "order", "signup": "customer"}


def route_events(spark: SparkSession, tables_dir: str, routes: dict[str, str] | None = None,
                 tag: str = "event_type") -> DataFrame:
    """Route rows of the ``events`` table by another tag column."""
    events = read_table(spark, tables_dir, "events")
    return routed(route_by_tag(events, tag, routes or EVENT_TYPE_ROUTES)).select("event_id", "route")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB). Route matching ignores case per character; the
# tags in use are matched here with an explicit list of the case variants.

def _route_case_sql(column: str, routes: dict[str, str]) -> str:
    whens = []
    for name, route in routes.items():
        classes = "".join(
            "[" + "".join(f"\\x{{{ord(c):x}}}" if ord(c) > 0x7F else _re_escape(c)
                          for c in sorted(case_variants(ch))) + "]"
            for ch in name)
        whens.append(f"WHEN regexp_full_match({column}, '{classes}') THEN '{route}'")
    return "CASE " + " ".join(whens) + " END"


def _re_escape(c: str) -> str:
    return "\\" + c if c in r"\^-]" else c


def routed_tags_sql(routes: dict[str, str] = TAG_ROUTES) -> str:
    return f"WITH r AS (SELECT *, {_route_case_sql('tag', routes)} AS route FROM tagged_events)\n"


EVENT_ROUTING_SQL = (f"SELECT * FROM (SELECT event_id, {_route_case_sql('event_type', EVENT_TYPE_ROUTES)} "
                     "AS route FROM events) WHERE route IS NOT NULL")


TAG_ROUTING_SQL = routed_tags_sql() + "SELECT event_id, tag, value, route FROM r WHERE route IS NOT NULL"
TAG_UNMATCHED_SQL = routed_tags_sql() + "SELECT event_id, tag, value FROM r WHERE route IS NULL"
ROUTE_COUNTS_SQL = routed_tags_sql() + """
SELECT route, count(*) AS events, CAST(sum(coalesce(value, 0)) AS BIGINT) AS total
FROM r WHERE route IS NOT NULL GROUP BY route"""
ROUTE_RUNNING_SUM_SQL = routed_tags_sql() + """
SELECT event_id, route, CAST(sum(coalesce(value, 0)) OVER (PARTITION BY route ORDER BY emitted_at, event_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM r WHERE route IS NOT NULL"""
PARITY_COUNTS_SQL = """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS parity, count(*) AS events,
       CAST(sum(value) AS BIGINT) AS total
FROM tagged_events WHERE value IS NOT NULL GROUP BY 1"""
PARITY_SPLIT_SQL = """
SELECT event_id, value, 'main' AS output FROM tagged_events
UNION ALL
SELECT event_id, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS output
FROM tagged_events WHERE value IS NOT NULL"""
INCREMENT_SQL = "SELECT event_id, CAST(value AS BIGINT) + 1 AS value FROM tagged_events"
ROLLING_SUM_SQL = """
SELECT event_id, 1 AS key, CAST(sum(coalesce(value, 0)) OVER (ORDER BY emitted_at, event_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM tagged_events"""
TAGGED_DEDUP_SQL = "SELECT DISTINCT ON (event_id) event_id, tag, value, emitted_at FROM tagged_events"
