"""Idempotent per-micro-batch outputs for ``foreachBatch`` jobs.

Some stream jobs need per-record results in arrival order (running totals,
per-line watermarks) that Spark's streaming operators cannot express, since
window functions are not allowed on streams. Those jobs run each micro-batch
as an ordinary distributed batch plan inside ``foreachBatch`` and keep what
they need of earlier batches as tables.

Exactly-once rests on two facts: the file source records which files make up
batch N before the batch runs, so a replay after a failure sees the same
rows; and every output of batch N is written to its own ``batch_id=N``
partition with dynamic partition overwrite, so a replay replaces whatever a
failed attempt left instead of adding to it. A batch after the first finds
the tables of the earlier ones, or fails: results that were lost must not
pass for results that never were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedwork.session import RECOMMENDED_CONF

BATCH_COLUMN = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def as_struct(schema: StructType | str) -> StructType:
    """A schema given as DDL text or as a ``StructType``; DDL is parsed by
    the active session, so module constants can stay plain text."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class BatchTables:
    """A folder of tables, each partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._found: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write (or, on replay, replace) the rows of ``name`` for one batch."""
        if batch_id > 0 and name not in self._found and not self.exists(name):
            raise RuntimeError(f"{self.path(name)} is missing, but batch {batch_id} isn't the first: "
                               "the results of earlier batches are lost")
        self._found.add(name)
        (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path(name)))

    def exists(self, name: str) -> bool:
        """Whether any batch, even one without rows, has written ``name``."""
        try:
            self.spark.read.schema(f"{BATCH_COLUMN} long").parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def read_batch(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        """Rows of ``name`` written by one batch; empty when it wrote none."""
        schema = as_struct(schema)
        if batch_id < 0:
            return self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{BATCH_COLUMN}={batch_id}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def read_all(self, name: str, schema: StructType | str, with_batch: bool = False) -> DataFrame:
        """Rows of ``name`` over all batches."""
        full = StructType(list(as_struct(schema).fields)).add(BATCH_COLUMN, "long")
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            df = self.spark.createDataFrame([], full)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def last_batch(self, name: str) -> int | None:
        """The largest batch id that wrote ``name``."""
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        return df.agg(F.max(BATCH_COLUMN)).first()[0]


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stateful query with ``n`` state partitions.

    A streaming query fixes its number of state partitions (the shuffle
    partitions of its stateful operators) at its first checkpoint, from the
    session setting in force when it starts; the query works on a copy of
    the session, so the setting is restored right after the start. ``None``
    uses the cluster's default parallelism (its total cores).

    The state store is fixed in the same way. It is RocksDB whatever the session
    has: Spark's default one holds all state in the memory of the executors.
    """
    wanted = {"spark.sql.shuffle.partitions": str(n or spark.sparkContext.defaultParallelism),
              STATE_STORE: RECOMMENDED_CONF[STATE_STORE]}
    old = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def run_each_batch(stream: DataFrame, process: Callable[[DataFrame, int], None],
                   checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, name: str | None = None,
                   output_mode: str = "append") -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` on every micro-batch (for an
    aggregating stream, ``output_mode`` picks changed rows or all rows)."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class UpsertLog:
    """A table keyed by ``keys`` into which rows are upserted batch by batch.

    Each batch writes the rows it changed to ``updates`` (idempotently, per
    batch). The table is the newest row per key: by default the one of the
    latest batch, or the one with the highest ``newest`` columns where the
    rows tell their own version, so that versions may arrive in any order.
    :meth:`compact` folds all updates so far into a snapshot, written to a
    fresh folder and then recorded in a small commit log; reads take the
    newest committed snapshot plus the updates of later batches, so their
    cost follows the table size and the recent updates rather than the whole
    history. The log compacts by itself every ``compact_every`` batches. A
    compaction that stops before its commit is never read.
    """

    COMMITS = "upto long, path string"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType | str,
                 newest: list[Column | str] | None = None, compact_every: int | None = 100):
        self.spark = spark
        self.tables = BatchTables(spark, root)
        self.keys = keys
        self.schema = schema
        self.newest = newest or [BATCH_COLUMN]
        self.compact_every = compact_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.tables.write(changed, "updates", batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact()

    def start_from(self, table: DataFrame) -> None:
        """Begin with the rows of ``table``, one per key, as if a batch before
        the first had written them. Once done it isn't repeated."""
        if self._snapshot() is None:
            self._save(table, -1)

    def _save(self, table: DataFrame, upto: int) -> None:
        path = self.tables.path(f"snapshots/upto={upto}-{uuid.uuid4().hex}")
        (table.repartitionByRange(self.spark.sparkContext.defaultParallelism, *self.keys)
         .sortWithinPartitions(*self.keys).write.mode("errorifexists").parquet(path))
        self.spark.createDataFrame([(upto, path)], self.COMMITS).coalesce(1).write.mode("append").parquet(
            self.tables.path("compactions"))

    def _snapshot(self, upto: int | None = None) -> tuple[int, str] | None:
        """The newest committed snapshot covering no batch after ``upto``."""
        try:
            log = self.spark.read.schema(self.COMMITS).parquet(self.tables.path("compactions"))
        except AnalysisException:
            return None
        if upto is not None:
            log = log.where(F.col("upto") <= upto)
        row = log.orderBy(F.col("upto").desc()).first()
        return (row["upto"], row["path"]) if row else None

    def rows(self, upto: int | None = None) -> DataFrame:
        """The newest snapshot's rows plus the updates written after it (up
        to ``upto``), with their ``batch_id``; a key may appear more than
        once. Enough for set membership, and cheap to filter: snapshots are
        sorted by key, so key-range filters skip most of them."""
        schema = as_struct(self.schema)
        snap = self._snapshot(upto)
        updates = self.tables.read_all("updates", schema, with_batch=True)
        if upto is not None:
            updates = updates.where(F.col(BATCH_COLUMN) <= upto)
        if snap is not None:
            base = self.spark.read.schema(schema).parquet(snap[1]).withColumn(
                BATCH_COLUMN, F.lit(snap[0]).cast("long"))
            updates = updates.where(F.col(BATCH_COLUMN) > snap[0]).unionByName(base)
        return updates

    def table(self, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The newest row per key (over batches up to ``upto`` when given;
        a replayed batch reads the table as of the batch before it). With
        ``only`` (a frame of key columns), just those keys: the log rows are
        cut down by a semi join before they are merged, so the merge shuffles
        only the rows of those keys."""
        schema = as_struct(self.schema)
        updates = self.rows(upto)
        if only is not None:
            updates = updates.join(only.select(*self.keys).distinct(), self.keys, "left_semi")
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = updates.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.struct(*self.newest)).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self) -> int | None:
        """Fold the updates so far into a committed snapshot; returns the
        last batch id it covers."""
        upto = self.tables.last_batch("updates")
        if upto is None:
            return None
        snap = self._snapshot()
        if snap is not None and snap[0] >= upto:
            return snap[0]
        self._save(self.table(upto), upto)
        return upto
