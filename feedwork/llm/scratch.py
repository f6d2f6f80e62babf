"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwork.session import new_run_dir


class Scratch:
    """A fresh folder for the intermediate tables of one run.

    Writing a table and reading it back cuts the lineage: a lost executor
    costs only the step in progress, and nothing is computed twice.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.tables = 0

    def save(self, frame: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
