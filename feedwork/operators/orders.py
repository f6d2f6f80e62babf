"""Order records: extract, nest, envelope.

An order record has 24 fields. The extract reads only the order id and the
id of the source system; the other fields keep their defaults (0 for the two
numeric states, null for text). Nested and flat forms are both provided: the
nested form is ``body.basic_order.<field>``; the flat form has the fields as
top-level columns in record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields of an order record, in record order, with their Spark types.
ORDER_RECORD_FIELDS = [
    ("id", "bigint"),
    ("source_id", "bigint"),
    ("order_sn", "string"),
    ("order_type", "string"),
    ("order_brand", "string"),
    ("order_take_type", "string"),
    ("channel_key", "string"),
    ("operator_status", "string"),
    ("channel_order_sn", "string"),
    ("channel_order_id", "string"),
    ("serial_no", "string"),
    ("store_code", "string"),
    ("store_name", "string"),
    ("warehouse_no", "string"),
    ("customer_account", "string"),
    ("customer_mobile", "string"),
    ("region_code", "string"),
    ("city_code", "string"),
    ("status", "int"),
    ("payment_status", "int"),
    ("order_status", "string"),
    ("process_status", "string"),
    ("pickup_code", "string"),
    ("ticket_no", "string"),
]
ORDER_RECORD_COLUMNS = [name for name, _ in ORDER_RECORD_FIELDS]
# Fields whose null is read as 0.
ZERO_DEFAULT_FIELDS = ("source_id", "status", "payment_status")

# The label printed with every extracted order.
ORDER_SOURCE_LABEL = "oms order datasource"


def _default(name: str, spark_type: str) -> Column:
    if name in ZERO_DEFAULT_FIELDS:
        return F.lit(0).cast(spark_type)
    return F.lit(None).cast(spark_type)


def order_ids(orders: DataFrame, id_col: str = "id", source_col: str = "source_id") -> DataFrame:
    """``id, source_id`` as 64-bit integers; a null source id reads as 0."""
    return orders.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.coalesce(F.col(source_col).cast("bigint"), F.lit(0).cast("bigint")).alias("source_id"))


def first_orders(ids: DataFrame, n: int) -> DataFrame:
    """The ``n`` orders with the lowest ids. Spark runs ``orderBy + limit``
    as a top-``n`` per task and a merge of at most ``n`` rows per task."""
    return ids.orderBy("id").limit(n)


def record_columns(ids: DataFrame) -> list[Column]:
    """The 24 record fields built from ``id`` and ``source_id``; the rest
    take their defaults."""
    cols = []
    for name, spark_type in ORDER_RECORD_FIELDS:
        if name in ("id", "source_id"):
            cols.append(F.col(name).cast(spark_type).alias(name))
        else:
            cols.append(_default(name, spark_type).alias(name))
    return cols


def flat_record(ids: DataFrame) -> DataFrame:
    """One flat 24-column order record per ``id, source_id`` row."""
    return ids.select(*record_columns(ids))


def full_record(orders: DataFrame, *more: Column | str) -> DataFrame:
    """All 24 fields taken from the table columns of the same name, unchanged,
    with nulls in ``source_id``, ``status`` and ``payment_status`` read as 0;
    then the columns ``more``."""
    cols = []
    for name, spark_type in ORDER_RECORD_FIELDS:
        c = F.col(name).cast(spark_type)
        if name in ZERO_DEFAULT_FIELDS:
            c = F.coalesce(c, F.lit(0).cast(spark_type))
        cols.append(c.alias(name))
    return orders.select(*cols, *more)


def nest_record(flat: DataFrame) -> DataFrame:
    """``id, body struct<basic_order struct<...24 fields>>``."""
    record = F.struct(*[F.col(n) for n in ORDER_RECORD_COLUMNS])
    return flat.select(F.col("id"), F.struct(record.alias("basic_order")).alias("body"))


def envelope(nested: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Wrap each nested record as ``id, body, ingest_ms``.

    ``ingest_ms`` is ``clock_ms`` when given (repeatable runs), otherwise the
    wall clock in epoch milliseconds, fixed once per query by Spark.
    """
    ingest = (F.lit(clock_ms).cast("bigint") if clock_ms is not None
              else F.unix_millis(F.current_timestamp()))
    return nested.select("id", "body", ingest.alias("ingest_ms"))


def flatten_envelope(env: DataFrame, label: str | None = None) -> DataFrame:
    """The envelope with its record flattened; ``label`` first when given."""
    cols = [F.col(f"body.basic_order.{n}").alias(n) for n in ORDER_RECORD_COLUMNS]
    head = [F.lit(label).alias("label")] if label is not None else []
    return env.select(*head, *cols, "ingest_ms")
