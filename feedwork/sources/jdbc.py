"""Relational sources over JDBC.

Tables are read in parallel slices of a numeric column (``partitionColumn``
with bounds measured from the table), so a large table is not pulled through
one connection. Caller values are never spliced into SQL text: a bound is
applied as a DataFrame filter, which Spark pushes into the generated
``WHERE`` clause with the dialect's own literal quoting, or passed through
``spark.sql(..., args=...)`` over a view of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_options(url: str, dbtable: str, *, user: str | None = None,
                 password: str | None = None, driver: str | None = None,
                 fetch_size: int = 10_000, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connection options; no credential has a default."""
    opts = {"url": url, "dbtable": dbtable, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update(extra or {})
    return opts


def subquery(sql: str, alias: str = "src") -> str:
    """Wrap a SELECT as a derived table, which (unlike the ``query`` option)
    can be combined with ``partitionColumn``."""
    return f"({sql}) {alias}"


def column_bounds(spark: SparkSession, options: dict[str, str], column: str) -> tuple[int, int] | None:
    """Min and max of ``column``, computed by the database (one row back)."""
    probe = dict(options)
    probe["dbtable"] = subquery(
        f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {options['dbtable']}", "bounds")
    row = spark.read.format("jdbc").options(**probe).load().first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_slices(spark: SparkSession, options: dict[str, str], column: str,
                num_partitions: int, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read the source in ``num_partitions`` parallel slices of ``column``.

    Spark issues one query per slice with a range predicate on ``column``;
    rows outside the bounds fall into the first or last slice, so no row is
    lost. An empty table is read in one slice.
    """
    bounds = bounds if bounds is not None else column_bounds(spark, options, column)
    reader = spark.read.format("jdbc").options(**options)
    if bounds is not None and num_partitions > 1 and bounds[1] > bounds[0]:
        reader = (reader.option("partitionColumn", column)
                  .option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1] + 1))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def bound_above(source: DataFrame, column: str, lo: int) -> DataFrame:
    """Rows of ``source`` whose ``column`` is greater than ``lo``.

    ``lo`` is a bound value: the filter reaches the source (JDBC ``WHERE``
    or parquet row-group statistics) as a typed literal, never as text.
    """
    return source.where(F.col(column) > F.lit(lo).cast("bigint"))
