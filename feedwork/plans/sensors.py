"""Jobs over the sensor feed (``sensor_feed``: line_id, received_at,
source_file, line).

A reading line is ``sensor_id,epoch_seconds,value[,...]``: the id exactly as
written, seconds as a 64-bit integer, the value a decimal number, NaN or
Infinity once stripped of characters up to U+0020 at both ends. Arrival order
is ``(received_at, line_id)``. Windows are 10 seconds, epoch-aligned; the
watermark trails the newest event by 1 second, and a line whose window had
closed when it arrived is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.checks import fail_unless
from feedwork.functions.lines import (
    event_time,
    parse_reading,
    reading_is_valid,
    reading_seconds,
    reading_sensor,
    reading_value,
)
from feedwork.operators.reshape import key_value
from feedwork.operators.running import DEFAULT_ROWS_PER_BUCKET, range_buckets, running_aggregate
from feedwork.operators.windows import late_flag, tumbling_min, window_start, with_prior_max
from feedwork.session import new_run_dir
from feedwork.sinks.labelled import all_or_nothing, write_table
from feedwork.sources.tables import read_table

FEED = "sensor_feed"
# A sensor that sends nothing for longer is out.
MAX_SILENCE_SECONDS = 300


def parsed_readings(feed: DataFrame) -> DataFrame:
    """The feed with a ``reading`` struct (sensor_id, ts_s, value, valid)."""
    return feed.withColumn("reading", parse_reading("line"))


def reading_columns(line: str = "line") -> list:
    """Typed ``sensor_id, ts_s, value`` of a valid line."""
    return [reading_sensor(line).alias("sensor_id"), reading_seconds(line).alias("ts_s"),
            reading_value(line).alias("value")]


def valid_readings(feed: DataFrame) -> DataFrame:
    """Typed readings of the valid lines, with the feed's own columns."""
    return feed.where(reading_is_valid("line")).select(
        "line_id", "received_at", "source_file", *reading_columns())


def bad_readings(feed: DataFrame) -> DataFrame:
    """``line_id, source_file, line`` of every line that does not parse."""
    return feed.where(~reading_is_valid("line")).select("line_id", "source_file", "line")


def arrival_bucket(readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
    """A bucket column monotone in arrival order ``(received_at, line_id)``."""
    micros = F.unix_micros(F.col("received_at"))
    return range_buckets(readings, micros, rows_per_bucket).bucketing(micros)


ARRIVAL_ORDER = ["received_at", "line_id"]


def with_late_flag(readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   carried_max_ts: int | None = None, sizing: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max_ts`` (largest ``ts_s`` of earlier lines in arrival
    order, including ``carried_max_ts`` from before these rows) and ``late``.

    Buckets are sized on ``sizing`` (any superset of the rows with a
    ``received_at`` column, such as the unparsed feed), defaulting to the
    readings themselves."""
    bucket = arrival_bucket(sizing if sizing is not None else readings, rows_per_bucket)
    flagged = with_prior_max(readings, ts="ts_s", order_by=ARRIVAL_ORDER, bucket=bucket)
    if carried_max_ts is not None:
        flagged = flagged.withColumn(
            "prior_max_ts", F.greatest(F.col("prior_max_ts"), F.lit(carried_max_ts).cast("bigint")))
    return flagged.withColumn("late", late_flag("ts_s", "prior_max_ts"))


# --------------------------------------------------------------------------
# Jobs


def sensor_readings_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid readings; bad lines go to a quarantine table beside them."""
    feed = read_table(spark, tables_dir, FEED)
    out = out_dir or new_run_dir(spark, "sensor_readings_clean")
    clean = valid_readings(feed).select(
        "line_id", "received_at", "sensor_id", "ts_s",
        event_time("ts_s").alias("event_time"), "value")
    write_table(clean, f"{out}/readings")
    write_table(bad_readings(feed), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


def sensor_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be parsed as readings, written to a quarantine table."""
    feed = read_table(spark, tables_dir, FEED)
    out = out_dir or new_run_dir(spark, "sensor_line_quarantine")
    write_table(bad_readings(feed), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def checked_readings(feed: DataFrame) -> DataFrame:
    """Typed readings of ``feed``; a bad line stops the job and is named in
    the error."""
    message = F.concat(F.lit("bad reading line "), F.col("line_id").cast("string"),
                       F.lit(": '"), F.col("line"), F.lit("'"))
    return parsed_readings(feed).where(fail_unless(F.col("reading.valid"), message)).select(
        "line_id", "reading.sensor_id", "reading.ts_s", "reading.value")


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, failing the whole job on a bad line (named in the
    error) before any row is delivered."""
    return all_or_nothing(spark, "parse_readings_strict", checked_readings(read_table(spark, tables_dir, FEED)))


def sensor_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings as ``line_id, key = sensor_id, value``."""
    readings = valid_readings(read_table(spark, tables_dir, FEED))
    return key_value(readings, "sensor_id", "value", keep=["line_id"])


def sensor_event_time(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each valid reading with its event time and the watermark in force
    after it arrives (largest event time so far minus 1 s), in ms."""
    feed = read_table(spark, tables_dir, FEED)
    readings = valid_readings(feed).withColumn("event_ms", F.try_multiply(F.col("ts_s"), F.lit(1000)))
    running = running_aggregate(readings, "event_ms", order_by=ARRIVAL_ORDER,
                                bucket=arrival_bucket(feed, rows_per_bucket),
                                how="max", out="max_event_ms")
    return running.select("line_id", "sensor_id", "event_ms",
                          F.try_subtract("max_event_ms", F.lit(1000)).alias("watermark_ms"))


def sensor_window_min_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 10 s window, the lowest reading over all valid lines."""
    return tumbling_min(valid_readings(read_table(spark, tables_dir, FEED)))


def sensor_late_lines(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Valid lines that the streaming window minimum drops as late."""
    feed = read_table(spark, tables_dir, FEED)
    flagged = with_late_flag(valid_readings(feed), rows_per_bucket, sizing=feed)
    return flagged.where("late").select(
        "line_id", "sensor_id", "ts_s", window_start("ts_s").alias("window_start"))


def sensor_late_counts(spark: SparkSession, tables_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor, the number of late lines (sensors without any omitted)."""
    late = sensor_late_lines(spark, tables_dir, rows_per_bucket)
    return late.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("late_lines"))


def sensor_window_min_on_time(spark: SparkSession, tables_dir: str,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The window minimum over lines that are not late, as a batch: the
    final result of the streaming job with open windows included."""
    feed = read_table(spark, tables_dir, FEED)
    on_time = with_late_flag(valid_readings(feed), rows_per_bucket, sizing=feed).where(~F.col("late"))
    return tumbling_min(on_time)


def sensor_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text, from its first arrival.

    ``min(struct(received_at, line_id, source_file))`` per line combines
    map-side, so re-sent copies are reduced before the shuffle.
    """
    feed = read_table(spark, tables_dir, FEED)
    first = feed.groupBy("line").agg(F.min(F.struct("received_at", "line_id", "source_file")).alias("f"))
    return first.select("f.line_id", "f.received_at", "f.source_file", "line")


def sensor_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines that arrived and how many were bad."""
    feed = read_table(spark, tables_dir, FEED)
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((~reading_is_valid("line")).cast("long")).alias("bad_lines"))


def sensor_file_load_strict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed sensor files all or nothing: a bad line rejects its file.

    Rejected files are listed first (``<out>/rejected``: the file, its number
    of bad lines and the first of them); the readings of all other files then
    go to ``<out>/readings``. The list has a row per rejected file, so it is
    joined as its size allows, and no file has to fit in a task.
    """
    feed = read_table(spark, tables_dir, FEED)
    out = out_dir or new_run_dir(spark, "sensor_file_load_strict")
    rejected = bad_readings(feed).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_id").alias("line_id"), F.min_by("line", "line_id").alias("line"))
    write_table(rejected, f"{out}/rejected")
    listed = spark.read.parquet(f"{out}/rejected").select(F.col("source_file").alias("rejected_file"))
    accepted = valid_readings(feed).join(listed, F.col("source_file").eqNullSafe(F.col("rejected_file")), "left_anti")
    write_table(accepted.select("line_id", "source_file", "sensor_id", "ts_s", "value"), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def sensor_outages(spark: SparkSession, tables_dir: str, max_silence_s: int = MAX_SILENCE_SECONDS,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """When each sensor fell silent for more than ``max_silence_s`` seconds:
    from one reading to the next, or without end where the newest reading of
    all sensors is that much later."""
    readings = valid_readings(read_table(spark, tables_dir, FEED)).select("sensor_id", "ts_s")
    before = running_aggregate(readings, "ts_s", order_by=["ts_s"], partition_by=["sensor_id"], how="max",
                               bucket=range_buckets(readings, F.col("ts_s"), rows_per_bucket).bucketing(F.col("ts_s")),
                               include_current=False, out="silent_from")
    # A difference beyond 64 bits is null and long enough.
    silent = lambda start, end: F.coalesce(F.try_subtract(end, start) > max_silence_s, F.lit(True))
    ended = before.where(F.col("silent_from").isNotNull() & silent(F.col("silent_from"), F.col("ts_s"))).select(
        "sensor_id", "silent_from", F.col("ts_s").alias("silent_to"))
    last = readings.groupBy("sensor_id").agg(F.max("ts_s").alias("silent_from"))
    newest = F.lit(last.agg(F.max("silent_from")).first()[0]).cast("long")
    lasting = last.where(silent(F.col("silent_from"), newest)).select(
        "sensor_id", "silent_from", F.lit(None).cast("long").alias("silent_to"))
    return ended.unionByName(lasting)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

VALID_READINGS_SQL = r"""
WITH split AS (SELECT line_id, received_at, source_file, line, string_split(line, ',') AS p FROM sensor_feed),
stripped AS (
  SELECT line_id, received_at, source_file, line, p[1] AS sensor_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts_s,
         p[3] AS raw, regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM split),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN
              CASE WHEN v LIKE '%NaN' THEN CAST('NaN' AS DOUBLE)
                   WHEN v LIKE '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                   WHEN v LIKE '%Infinity' THEN CAST('Infinity' AS DOUBLE)
                   ELSE TRY_CAST(v AS DOUBLE) END END AS value
  FROM stripped),
marked AS (SELECT *, coalesce(ts_s IS NOT NULL AND value IS NOT NULL AND raw <> '', false) AS ok FROM parsed),
readings AS (SELECT * FROM marked WHERE ok),
bad AS (SELECT * FROM marked WHERE NOT ok)
"""

SENSOR_CLEAN_SQL = VALID_READINGS_SQL + (
    "SELECT line_id, received_at, sensor_id, ts_s, to_timestamp(ts_s) AS event_time, value FROM readings")
SENSOR_QUARANTINE_SQL = VALID_READINGS_SQL + "SELECT line_id, source_file, line FROM bad"
SENSOR_KEY_VALUE_SQL = VALID_READINGS_SQL + "SELECT line_id, sensor_id AS key, value FROM readings"
SENSOR_EVENT_TIME_SQL = VALID_READINGS_SQL + """
SELECT line_id, sensor_id, ts_s * 1000 AS event_ms,
       max(ts_s * 1000) OVER (ORDER BY received_at, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1000 AS watermark_ms
FROM readings"""
SENSOR_WINDOW_MIN_SQL = VALID_READINGS_SQL + """
SELECT sensor_id, ts_s - (ts_s % 10 + 10) % 10 AS window_start,
       ts_s - (ts_s % 10 + 10) % 10 + 10 AS window_end,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE) ELSE min(value) END AS min_value
FROM readings GROUP BY 1, 2"""
LATE_READINGS_SQL = VALID_READINGS_SQL + """,
flagged AS (
  SELECT *, ts_s - (ts_s % 10 + 10) % 10 AS window_start,
         max(ts_s) OVER (ORDER BY received_at, line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM readings),
late AS (SELECT * FROM flagged WHERE prior_max >= window_start + 11)
"""
SENSOR_LATE_LINES_SQL = LATE_READINGS_SQL + "SELECT line_id, sensor_id, ts_s, window_start FROM late"
SENSOR_LATE_COUNTS_SQL = LATE_READINGS_SQL + (
    "SELECT sensor_id, count(*) AS late_lines FROM late GROUP BY sensor_id")
SENSOR_WINDOW_MIN_ON_TIME_SQL = LATE_READINGS_SQL + """
SELECT sensor_id, window_start, window_start + 10 AS window_end,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE) ELSE min(value) END AS min_value
FROM flagged WHERE prior_max IS NULL OR prior_max < window_start + 11 GROUP BY 1, 2"""
SENSOR_DEDUP_LINES_SQL = """
SELECT line_id, received_at, source_file, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY received_at, line_id) AS k FROM sensor_feed)
WHERE k = 1"""
SENSOR_FILE_QUALITY_SQL = VALID_READINGS_SQL + """
SELECT source_file, count(*) AS lines, CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS bad_lines
FROM marked GROUP BY source_file"""
SENSOR_FEED_COPY_SQL = "SELECT line_id, received_at, source_file, line FROM sensor_feed"
SENSOR_FILE_LOAD_SQL = VALID_READINGS_SQL + """
SELECT line_id, source_file, sensor_id, ts_s, value FROM readings
WHERE source_file NOT IN (SELECT source_file FROM bad)"""
SENSOR_OUTAGES_SQL = VALID_READINGS_SQL + """,
gaps AS (
  SELECT sensor_id, ts_s AS silent_from, lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s) AS silent_to
  FROM (SELECT DISTINCT sensor_id, ts_s FROM readings))
SELECT * FROM gaps WHERE coalesce(silent_to, (SELECT max(ts_s) FROM readings)) - silent_from > 300"""
