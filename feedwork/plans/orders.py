"""Order extract jobs over the order-management table (``oms_orders``).

The extract reads order ids and source-system ids from a relational source,
builds 24-field order records, wraps each with an ingest time and writes the
labelled records. The source is any DataFrame: a parquet table here, or a
JDBC table read in parallel id slices (:mod:`feedwork.sources.jdbc`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators.orders import (
    ORDER_RECORD_FIELDS,
    ORDER_SOURCE_LABEL,
    ZERO_DEFAULT_FIELDS,
    envelope,
    first_orders,
    flat_record,
    flatten_envelope,
    full_record,
    nest_record,
    order_ids,
)
from feedwork.operators.reshape import distinct_rows
from feedwork.session import new_run_dir
from feedwork.sources.jdbc import jdbc_options, read_slices, subquery
from feedwork.sinks.labelled import write_table
from feedwork.sources.tables import read_table
from feedwork.streaming.batches import BATCH_COLUMN, UpsertLog

ORDERS = "oms_orders"
# Number of orders the entry-point extract takes.
EXTRACT_LIMIT = 10
# Fixed ingest clock for repeatable envelope runs (epoch milliseconds).
FIXED_CLOCK_MS = 1_700_000_000_000
# Default lower bound of the bound-source scan.
DEFAULT_SOURCE_BOUND = 101


def orders_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS)


def extract(source: DataFrame, limit: int | None = None, clock_ms: int | None = None,
            label: str | None = ORDER_SOURCE_LABEL) -> DataFrame:
    """Source rows -> ids -> (optional first ``limit`` by id) -> record ->
    envelope -> flat labelled rows.

    The limit is taken on the narrow id projection, ordered by id, which
    Spark runs as a per-task top-k and a merge of ``limit`` rows per task.
    """
    ids = order_ids(source)
    if limit is not None:
        ids = first_orders(ids, limit)
    return flatten_envelope(envelope(nest_record(flat_record(ids)), clock_ms), label)


# --------------------------------------------------------------------------
# Jobs


def order_extract_first_ten(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            limit: int = EXTRACT_LIMIT) -> DataFrame:
    """The default entry point: the first ``limit`` orders by id as labelled
    envelope rows, written to an output folder and returned as read back."""
    out = out_dir or new_run_dir(spark, "order_extract_first_ten")
    write_table(extract(orders_source(spark, tables_dir), limit=limit), f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def order_extract_jdbc(spark: SparkSession, url: str, out_dir: str, *, table: str = "orders",
                       slices: int | None = None, limit: int | None = None, **connection) -> DataFrame:
    """The order extract over a relational database.

    Only ``id`` and ``source_id`` are selected in the database; the table is
    read in ``slices`` parallel id ranges (default: the cluster's cores),
    with bounds measured by the database. ``connection`` holds ``user``,
    ``password``, ``driver`` and other options; none has a default. The
    labelled records are written to ``<out_dir>/orders``.
    """
    options = jdbc_options(url, subquery(f"SELECT id, source_id FROM {table}"), **connection)
    source = read_slices(spark, options, "id", slices or spark.sparkContext.defaultParallelism)
    write_table(extract(source, limit=limit), f"{out_dir}/orders")
    return spark.read.parquet(f"{out_dir}/orders")


def order_extract_full(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Every order as a labelled envelope row, written as a table."""
    src = source if source is not None else orders_source(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "order_extract_full")
    write_table(extract(src), f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def order_nest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat 24-field record per order, built from the two ids."""
    return flat_record(order_ids(orders_source(spark, tables_dir)))


def order_nest_full_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat 24-field record per order with every field from the table."""
    return full_record(orders_source(spark, tables_dir))


def order_envelope(spark: SparkSession, tables_dir: str, clock_ms: int | None = FIXED_CLOCK_MS) -> DataFrame:
    """Each record wrapped with its id and ``ingest_ms`` (fixed clock by
    default; ``None`` for the wall clock), flattened."""
    return extract(orders_source(spark, tables_dir), clock_ms=clock_ms, label=None)


def order_scan_bound_source(spark: SparkSession, tables_dir: str,
                            lo: int = DEFAULT_SOURCE_BOUND) -> DataFrame:
    """``id, source_id`` of orders with ``source_id > lo``.

    ``lo`` is passed as a named parameter of the statement, never spliced
    into its text; the predicate reaches the scan (parquet statistics here,
    the database's WHERE clause for a JDBC source).
    """
    return spark.sql("SELECT id, source_id FROM {orders} WHERE source_id > :lo",
                     args={"lo": lo}, orders=orders_source(spark, tables_dir))


def distinct_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct source ids by value (null once if present)."""
    return distinct_rows(orders_source(spark, tables_dir), "source_id")


def order_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per source id, null forming its own group."""
    return orders_source(spark, tables_dir).groupBy("source_id").agg(F.count(F.lit(1)).alias("orders"))


# --------------------------------------------------------------------------
# Relational store for an order source built elsewhere

def store_order_source(source: DataFrame, path: str, slices: int) -> str:
    """Load ``id, source_id`` rows into a store of ``slices`` files, each
    holding one contiguous id range (range partitioning samples the ids)."""
    (source.select(F.col("id").cast("bigint"), F.col("source_id").cast("bigint"))
     .repartitionByRange(slices, "id").sortWithinPartitions("id")
     .write.mode("errorifexists").parquet(path))
    return path


def read_order_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back; every id slice is a file, read in parallel."""
    return spark.read.parquet(path)


def extract_ids(source: DataFrame) -> DataFrame:
    """``id, source_id`` with a null source id read as 0."""
    return order_ids(source)


# --------------------------------------------------------------------------
# Incremental extract

class IncrementalOrderLoad:
    """Upsert changed orders into a target keyed by id, one run at a time.

    Each run reads source rows with ``updated_at`` after the high-water mark
    (the largest ``updated_at`` loaded so far) and upserts their records. A
    run that stops before its rows are committed leaves nothing to read, so
    the next run repeats its work: nothing is lost or counted twice. Of an
    order's versions the newest ``updated_at`` wins; on equal times the one
    loaded first stays.
    """

    def __init__(self, spark: SparkSession, target_dir: str, compact_every: int | None = 50):
        self.log = UpsertLog(spark, target_dir, ["id"], TARGET_SCHEMA,
                             newest=["updated_at", -F.col(BATCH_COLUMN)], compact_every=compact_every)

    def high_water_mark(self, last_run: int | None) -> int | None:
        """Largest loaded ``updated_at`` in epoch microseconds. Runs load ever
        later rows, so it is that of the last run."""
        if last_run is None:
            return None
        loaded = self.log.tables.read_batch("updates", last_run, TARGET_SCHEMA)
        return loaded.agg(F.max(F.unix_micros("updated_at"))).first()[0]

    def run(self, source: DataFrame) -> int:
        """Load the rows changed since the last committed run; returns the
        number of rows loaded (0 leaves the target unchanged)."""
        last_run = self.log.tables.last_batch("updates")
        high_water = self.high_water_mark(last_run)
        # The mark is folded into a timestamp literal, so the filter reaches
        # the source scan.
        changed = (source if high_water is None else
                   source.where(F.col("updated_at") > F.timestamp_micros(F.lit(high_water))))
        this_run = 0 if last_run is None else last_run + 1
        self.log(changed.select(*record_columns_with_updated_at()), this_run)
        return self.log.tables.read_batch("updates", this_run, TARGET_SCHEMA).count()

    def table(self) -> DataFrame:
        """The target: one row per id."""
        return self.log.table()

    def compact(self) -> None:
        """Fold the runs so far into one snapshot, from which reads start."""
        self.log.compact()


TARGET_SCHEMA = ", ".join(f"{n} {t}" for n, t in ORDER_RECORD_FIELDS) + ", updated_at timestamp"


def record_columns_with_updated_at() -> list:
    """Record columns built from ``id`` and ``source_id``, plus ``updated_at``."""
    cols = []
    for name, spark_type in ORDER_RECORD_FIELDS:
        if name == "id":
            cols.append(F.col("id").cast("bigint").alias("id"))
        elif name == "source_id":
            cols.append(F.coalesce(F.col("source_id").cast("bigint"), F.lit(0).cast("bigint")).alias(name))
        elif name in ZERO_DEFAULT_FIELDS:
            cols.append(F.lit(0).cast(spark_type).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type).alias(name))
    cols.append(F.col("updated_at"))
    return cols


def order_extract_incremental(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                              runs: int = 1) -> DataFrame:
    """Run the incremental extract ``runs`` times against the order table
    (a run after the first finds nothing new and changes nothing) and return
    the target. Pass the same ``target_dir`` on later calls to continue."""
    target = target_dir or new_run_dir(spark, "order_extract_incremental")
    loader = IncrementalOrderLoad(spark, target)
    source = orders_source(spark, tables_dir)
    for _ in range(runs):
        loader.run(source)
    return loader.table()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

def _record_sql(full: bool) -> str:
    cols = []
    for name, t in ORDER_RECORD_FIELDS:
        sql_type = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR"}[t]
        if name == "id":
            cols.append("id")
        elif name in ZERO_DEFAULT_FIELDS and (full or name == "source_id"):
            cols.append(f"CAST(coalesce({name}, 0) AS {sql_type}) AS {name}")
        elif name in ZERO_DEFAULT_FIELDS:
            cols.append(f"CAST(0 AS {sql_type}) AS {name}")
        elif full:
            cols.append(name)
        else:
            cols.append(f"CAST(NULL AS {sql_type}) AS {name}")
    return ", ".join(cols)


def full_record_sql() -> str:
    """The select list of a record with every field from the table."""
    return _record_sql(True)


ORDER_RECORD_SQL = f"SELECT {_record_sql(False)} FROM oms_orders"
ORDER_FULL_RECORD_SQL = f"SELECT {_record_sql(True)} FROM oms_orders"
ORDER_ENVELOPE_SQL = f"SELECT {_record_sql(False)}, CAST({FIXED_CLOCK_MS} AS BIGINT) AS ingest_ms FROM oms_orders"
ORDER_INCREMENTAL_SQL = f"SELECT {_record_sql(False)}, updated_at FROM oms_orders"
ORDERS_ABOVE_BOUND_SQL = f"SELECT id, source_id FROM oms_orders WHERE source_id > {DEFAULT_SOURCE_BOUND}"
DISTINCT_SOURCE_IDS_SQL = "SELECT DISTINCT source_id FROM oms_orders"
ORDER_SOURCE_COUNTS_SQL = "SELECT source_id, count(*) AS orders FROM oms_orders GROUP BY source_id"
