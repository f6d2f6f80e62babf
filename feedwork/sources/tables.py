"""Parquet tables in a folder, read as batch or as stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwork.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream.

    A table stored as a folder of parquet parts is streamed from that
    folder. A table stored as one file sits among other tables, and a file
    stream watches a folder, so the enclosing folder is read with a glob
    that keeps only this table's files. Known tables use their declared
    schema; others take it from the parquet footer. New files are picked up
    in later micro-batches.
    """
    batch = read_table(spark, tables_dir, name)
    schema = TABLES.get(name) or batch.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(table_path(tables_dir, name))
