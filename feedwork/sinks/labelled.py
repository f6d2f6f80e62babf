"""Labelled outputs, batch and streaming.

Every result can carry a label column (the name it is printed under) and is
written as a table: parquet by default, ``console`` for a preview. Streaming
writes go through Spark's file sink, whose commit log makes each
micro-batch's files visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwork.session import new_run_dir


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """Put a constant ``label`` column first (no-op for ``None``)."""
    if label is None:
        return df
    return df.select(F.lit(label).alias("label"), *df.columns)


def write_table(df: DataFrame, path: str, *, label: str | None = None, mode: str = "errorifexists",
                partition_by: list[str] | None = None, file_format: str = "parquet") -> str:
    """Write ``df`` (labelled when asked) to ``path`` and return the path."""
    writer = labelled(df, label).write.mode(mode).format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_stream(df: DataFrame, path: str, checkpoint: str, *, label: str | None = None,
                 partition_by: list[str] | None = None, output_mode: str = "append",
                 available_now: bool = True, processing_time: str | None = None,
                 file_format: str = "parquet") -> StreamingQuery:
    """Start a streaming write of ``df`` to ``path`` with its checkpoint.

    ``available_now`` processes everything present and stops (a resumable
    batch run); otherwise the query triggers every ``processing_time``.
    """
    writer = (labelled(df, label).writeStream.format(file_format)
              .outputMode(output_mode).option("checkpointLocation", checkpoint))
    if file_format not in ("console", "memory"):
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def all_or_nothing(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """The rows of ``df``, once all of them are written: a failing row leaves
    nothing to read, however few rows the reader wants."""
    path = f"{new_run_dir(spark, job)}/rows"
    write_table(df, path)
    return spark.read.parquet(path)
