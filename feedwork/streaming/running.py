"""Per-record running results on streams, in the order of the rows.

Spark's streaming operators emit at most one row per key per micro-batch
and do not allow window functions. A total "after each line" also depends on
every earlier line, and lines may be delivered late or out of order: a row
that arrives with an old time changes its own total and those of all rows
after it.

The order is therefore cut into slots of fixed width. Each micro-batch adds
its rows, and what they add to the aggregate of their slot, to tables of the
run folder (see :mod:`feedwork.streaming.batches`). The result at each row is
the aggregate of all earlier slots, taken from the small slot table, combined
with a running aggregate inside the row's slot. So a late row only changes
its slot, files may land in any order and micro-batches may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwork.operators.running import PREFIX_FANOUT, running_aggregate
from feedwork.streaming.batches import BatchTables, as_struct, await_done, run_each_batch

SLOT = "slot"
# Width of a slot for jobs ordered by time, in seconds, and by line id.
SLOT_SECONDS = 10
SLOT_LINES = 100_000
MERGE = {"sum": F.sum, "max": F.max}


def time_slot(time: Column | str, seconds: int = SLOT_SECONDS) -> Column:
    """The slot of a timestamp."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("long")


class SlottedRows:
    """``foreachBatch`` body that keeps rows and the aggregate of each slot.

    ``prepare(batch_df, batch_id)`` turns the raw batch into rows with the
    columns of ``schema`` (it may also write side outputs such as a
    quarantine). ``value`` is the column to aggregate per ``keys``, ``slot``
    the slot of a row, non-decreasing in ``order_by`` order. ``width`` is the
    width of a slot; a run folder keeps the one that it began with.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, *, order_by: list[Column | str],
                 slot: Column, width: int, prepare: Callable[[DataFrame, int], DataFrame], keys: list[str] | None = None,
                 value: str = "value", how: str = "sum"):
        self.tables = BatchTables(spark, root)
        self.schema = as_struct(schema).add(SLOT, "long")
        self.keys = keys or []
        self.totals_schema = StructType([self.schema[k] for k in self.keys]).add("bucket", "long").add("total", "long")
        self.order_by = order_by
        self.slot = slot
        # Named by the width, so that a run with another width fails.
        self.slots = f"slots_of_{width}"
        self.prepare = prepare
        self.value = value
        self.how = how

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch_df, batch_id).withColumn(SLOT, self.slot)
        self.tables.write(rows.select(*self.schema.names), "rows", batch_id)
        written = self.tables.read_batch("rows", batch_id, self.schema)
        totals = written.groupBy(*self.keys, F.col(SLOT).alias("bucket")).agg(
            MERGE[self.how](F.col(self.value).cast("long")).alias("total"))
        self.tables.write(totals, self.slots, batch_id)

    def rows(self) -> DataFrame:
        """All rows taken in so far."""
        return self.tables.read_all("rows", self.schema)

    def slot_totals(self) -> DataFrame:
        """The aggregate of every key and slot."""
        return (self.tables.read_all(self.slots, self.totals_schema).groupBy(*self.keys, "bucket")
                .agg(MERGE[self.how]("total").alias("total")))

    def running(self, out: str = "total", include_current: bool = True) -> DataFrame:
        """All rows taken in so far with their running aggregate."""
        return running_aggregate(
            self.rows(), self.value, order_by=self.order_by, bucket=F.col(SLOT), partition_by=self.keys,
            how=self.how, include_current=include_current, out=out, bucket_totals=self.slot_totals(),
            bucket_count=PREFIX_FANOUT * PREFIX_FANOUT)


def run_slotted(stream: DataFrame, job: SlottedRows, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None):
    """Start the job on ``stream``; with ``available_now`` wait for it."""
    query = run_each_batch(stream, job, checkpoint, available_now, processing_time)
    if available_now and processing_time is None:
        await_done(query)
    return query
