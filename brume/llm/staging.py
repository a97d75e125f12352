"""Intermediate tables of one run, written to the cluster's shared folder.

Writing a table cuts its lineage: a lost executor costs only the tasks that it
was running, and later steps never recompute an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.session import scratch_dir


class Staging:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self.tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
