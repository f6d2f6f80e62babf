"""Jobs over the order system's change log (``oms_order_changes``).

Each change holds a version of an order with its ``op``: ``delete`` removes
the order, anything else writes it. Changes may be delivered late, out of
order and more than once, so a version's place is told by its ``updated_at``;
at equal times a change beats the stored order, and a higher ``change_id`` a
lower one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators.orders import ORDER_RECORD_FIELDS, full_record
from feedwork.operators.running import DEFAULT_ROWS_PER_BUCKET, Bucketing, range_buckets, running_aggregate
from feedwork.plans.orders import ORDERS, TARGET_SCHEMA, full_record_sql
from feedwork.session import new_run_dir
from feedwork.sources.tables import read_table, stream_table
from feedwork.streaming.batches import UpsertLog, await_done, run_each_batch

CHANGES = "oms_order_changes"
# Files of the change log taken per micro-batch.
FILES_PER_TRIGGER = 1000


# --------------------------------------------------------------------------
# A copy of the order table kept in step with the change log


class OrderCopy:
    """``foreachBatch`` body that applies changes to a copy of the order table.

    The copy is an upsert log in which an order's newest version wins, in
    whatever order versions arrive. A deletion is kept as a version too, so
    that an older one delivered after it doesn't bring the order back.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = 100):
        self.log = UpsertLog(spark, f"{root.rstrip('/')}/orders", ["id"],
                             f"{TARGET_SCHEMA}, change_id long, deleted boolean",
                             newest=["updated_at", "change_id"], compact_every=compact_every)

    def start_from(self, orders: DataFrame) -> None:
        """Load the stored orders, once: later calls change nothing."""
        self.log.start_from(full_record(orders, "updated_at", F.lit(None).cast("long").alias("change_id"),
                                        F.lit(False).alias("deleted")))

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        versions = full_record(changes, "updated_at", "change_id", (F.col("op") == "delete").alias("deleted"))
        # One version per order is enough; the map side already reduces an
        # order with very many changes to one row per task.
        newest = versions.groupBy("id").agg(
            F.max_by(F.struct(*versions.columns), F.struct("updated_at", "change_id")).alias("v"))
        self.log(newest.select("v.*"), batch_id)

    def table(self) -> DataFrame:
        """The copy as it is now."""
        return self.log.table().where("NOT deleted").drop("change_id", "deleted")


def order_change_sync(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """A full copy of the order table with all changes applied, deletions
    included. The stored orders are loaded first; then the change log is read
    as a stream. Calling it again with the same ``run_dir`` resumes."""
    root = run_dir or new_run_dir(spark, "order_change_sync")
    copy = OrderCopy(spark, root)
    copy.start_from(read_table(spark, tables_dir, ORDERS))
    changes = stream_table(spark, tables_dir, CHANGES, max_files_per_trigger=FILES_PER_TRIGGER)
    await_done(run_each_batch(changes, copy, f"{root}/_checkpoint"))
    return copy.table()


# --------------------------------------------------------------------------
# How the status of orders developed


def order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, updated_at, order_status, deleted``: one row per order and time."""
    stored = orders.select("id", "updated_at", "order_status", F.lit(False).alias("deleted"),
                           F.lit(None).cast("long").alias("change_id"))
    logged = changes.select("id", "updated_at", "order_status", (F.col("op") == "delete").alias("deleted"), "change_id")
    return (stored.unionByName(logged).groupBy("id", "updated_at")
            .agg(F.max_by(F.struct("order_status", "deleted"), F.struct("change_id")).alias("v"))
            .select("id", "updated_at", "v.*"))


def status_runs(versions: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Unbroken runs of versions with the same status, as time intervals:
    ``id, order_status, valid_from, valid_to, step, next_status``. ``step`` is
    true where another status follows at once, so not after a deletion.

    A run starts where the version before has another status, and ends at the
    next such place or deletion. Both neighbours are found by running
    aggregates over ranges of time, so an order with very many versions is
    spread over tasks.
    """
    micros = F.unix_micros("updated_at")
    forward = range_buckets(versions, micros, rows_per_bucket).bucketing(micros)
    backward = Bucketing(-forward.column, forward.count)
    seen = running_aggregate(
        versions, F.struct("updated_at", "order_status", "deleted"), order_by=["updated_at"], bucket=forward,
        partition_by=["id"], how="max", include_current=False, out="before")
    gone = F.coalesce(F.col("before.deleted"), F.lit(True))
    starts = ~F.col("deleted") & (gone | ~F.col("order_status").eqNullSafe(F.col("before.order_status")))
    edges = seen.where(starts | (F.col("deleted") & ~gone)).drop("before")
    # Going back in time, the nearest later edge has the largest negative time.
    ends = running_aggregate(
        edges, F.struct((-micros).alias("time"), "deleted", "order_status"), order_by=[F.col("updated_at").desc()], bucket=backward,
        partition_by=["id"], how="max", include_current=False, out="after")
    return ends.where(~F.col("deleted")).select(
        "id", "order_status", F.col("updated_at").alias("valid_from"),
        F.timestamp_micros(-F.col("after.time")).alias("valid_to"),
        F.coalesce(~F.col("after.deleted"), F.lit(False)).alias("step"), F.col("after.order_status").alias("next_status"))


def order_status_history(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per order, the timeline of its statuses: from when to when each held."""
    versions = order_versions(*(read_table(spark, tables_dir, name) for name in (ORDERS, CHANGES)))
    return status_runs(versions, rows_per_bucket).select("id", "order_status", "valid_from", "valid_to")


def order_status_flow(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How often orders step from one status to the next, and the median time
    from the first version with the one to the first with the other.

    The median is exact: waits are ranked by a running count over ranges of
    waits, so the most usual step is spread over tasks too.
    """
    versions = order_versions(*(read_table(spark, tables_dir, name) for name in (ORDERS, CHANGES)))
    kind = ["from_status", "to_status"]
    steps = status_runs(versions, rows_per_bucket).where("step").select(
        F.col("order_status").alias("from_status"), F.col("next_status").alias("to_status"),
        (F.unix_micros("valid_to") - F.unix_micros("valid_from")).alias("wait"))
    waits = range_buckets(steps, F.col("wait"), rows_per_bucket).bucketing(F.col("wait"))
    ranked = running_aggregate(steps, F.lit(1), order_by=["wait"], bucket=waits, partition_by=kind, out="rank")
    counts = steps.groupBy(*[F.col(c).alias(f"of_{c}") for c in kind]).agg(F.count(F.lit(1)).alias("steps"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in kind]
    middle = F.col("rank").isin(F.floor((F.col("steps") + 1) / 2), F.floor((F.col("steps") + 2) / 2))
    return (ranked.join(counts, same).where(middle).groupBy(*kind, "steps")
            .agg((F.avg("wait") / 1_000_000).alias("median_wait_s")))


# --------------------------------------------------------------------------
# Checking a stored copy against the change log


def order_copy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with the stored orders according to the change log:
    ``missing`` and ``deleted`` orders, and ``changed`` fields with both
    values as text. A stored order newer than its newest change is right."""
    changes, orders = (read_table(spark, tables_dir, name) for name in (CHANGES, ORDERS))
    versions = full_record(changes, "updated_at", "change_id", (F.col("op") == "delete").alias("deleted"))
    newest = versions.groupBy("id").agg(
        F.max_by(F.struct(*versions.columns), F.struct("updated_at", "change_id")).alias("logged"))
    stored = full_record(orders, "updated_at")
    stored = stored.select(F.col("id").alias("stored_id"), F.struct(*stored.columns).alias("stored"))
    both = newest.join(stored, F.col("id") == F.col("stored_id"), "left").where(
        F.col("stored_id").isNull() | (F.col("stored.updated_at") <= F.col("logged.updated_at")))
    text = lambda side, name: F.col(f"{side}.{name}").cast("string")
    finding = lambda kind, name, stored, logged: F.struct(
        F.lit(kind).alias("finding"), name.cast("string").alias("field"),
        stored.cast("string").alias("stored"), logged.cast("string").alias("logged"))
    whole = lambda kind: F.array(finding(kind, *[F.lit(None)] * 3))
    fields = F.array(*[
        F.when(~text("stored", name).eqNullSafe(text("logged", name)),
               finding("changed", F.lit(name), text("stored", name), text("logged", name)))
        for name, _ in ORDER_RECORD_FIELDS[1:]])
    is_stored = F.col("stored_id").isNotNull()
    found = (F.when(F.col("logged.deleted") & is_stored, whole("deleted"))
             .when(~F.col("logged.deleted") & ~is_stored, whole("missing"))
             .when(~F.col("logged.deleted"), F.array_compact(fields)))
    return both.select("id", F.explode(found).alias("f")).select("id", "f.*")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

ORDER_COPY_SQL = f"""
WITH versions AS (
  SELECT {full_record_sql()}, updated_at, NULL AS change_id, 'insert' AS op FROM oms_orders
  UNION ALL SELECT {full_record_sql()}, updated_at, change_id, op FROM oms_order_changes)
SELECT * EXCLUDE (change_id, op, k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC NULLS LAST) AS k FROM versions)
WHERE k = 1 AND op <> 'delete'"""

STATUS_RUNS_SQL = """
WITH versions AS (
  SELECT id, updated_at, order_status, FALSE AS deleted, NULL AS change_id FROM oms_orders
  UNION ALL SELECT id, updated_at, order_status, op = 'delete', change_id FROM oms_order_changes),
counted AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC NULLS LAST) = 1),
linked AS (
  SELECT *, lag(order_status) OVER w AS old_status, coalesce(lag(deleted) OVER w, TRUE) AS gone
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
edges AS (
  SELECT *, lead(updated_at) OVER w AS valid_to, lead(deleted) OVER w AS ends_deleted,
         lead(order_status) OVER w AS next_status
  FROM (SELECT * FROM linked WHERE CASE WHEN deleted THEN NOT gone
                                        ELSE gone OR order_status IS DISTINCT FROM old_status END)
  WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
runs AS (SELECT * FROM edges WHERE NOT deleted)
"""
ORDER_STATUS_HISTORY_SQL = STATUS_RUNS_SQL + "SELECT id, order_status, updated_at AS valid_from, valid_to FROM runs"
ORDER_STATUS_FLOW_SQL = STATUS_RUNS_SQL + """
SELECT order_status AS from_status, next_status AS to_status, count(*) AS steps,
       median(epoch_us(valid_to) - epoch_us(updated_at)) / 1e6 AS median_wait_s
FROM runs WHERE ends_deleted = FALSE GROUP BY ALL"""
ORDER_COPY_AUDIT_SQL = f"""
WITH logged AS (
  SELECT {full_record_sql()}, updated_at, op FROM oms_order_changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1),
stored AS (SELECT {full_record_sql()}, updated_at FROM oms_orders),
newer AS (SELECT l.* FROM logged l LEFT JOIN stored s USING (id) WHERE s.id IS NULL OR s.updated_at <= l.updated_at),
fields AS (
  {" UNION ALL ".join(f"SELECT s.id, '{name}' AS field, CAST(s.{name} AS VARCHAR) AS stored, CAST(l.{name} AS VARCHAR) AS logged FROM stored s JOIN newer l USING (id) WHERE l.op <> 'delete'" for name, _ in ORDER_RECORD_FIELDS[1:])})
SELECT id, 'changed' AS finding, field, stored, logged FROM fields WHERE stored IS DISTINCT FROM logged
UNION ALL SELECT id, CASE WHEN op = 'delete' THEN 'deleted' ELSE 'missing' END, NULL, NULL, NULL FROM newer
WHERE (op = 'delete') = (id IN (SELECT id FROM stored))"""
