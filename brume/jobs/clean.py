"""Rebuild the clean readings table from landings.

One scan of the landings parses every current body and classifies each file
and entry; that table is written once, split by outcome, so the quarantine
and the readings come from the same pass. The clean table is the last-wins
deduplication of the readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brume.operators.readings import READING_COLUMNS, classify_entries, dedup_last_wins
from brume.schemas import CLEAN_COLUMNS
from brume.sinks.csv import write_clean_csv
from brume.sources.landings import current_parsed


@dataclass
class CleanBuild:
    spark: SparkSession
    out_dir: str
    entries_schema: StructType

    @property
    def entries_path(self) -> str:
        return f"{self.out_dir}/entries"

    @property
    def clean_path(self) -> str:
        return f"{self.out_dir}/clean"

    @property
    def csv_path(self) -> str:
        return f"{self.out_dir}/clean_csv"

    def _entries(self, outcome: str) -> DataFrame:
        return self.spark.read.schema(self.entries_schema).parquet(self.entries_path).where(F.col("outcome") == outcome)

    def readings(self) -> DataFrame:
        """Usable entries before deduplication, with source path and position."""
        return self._entries("reading").select(*READING_COLUMNS)

    def rejected(self) -> DataFrame:
        """Quarantined files (null ``pos``) and entries, with their reason."""
        return self._entries("rejected").select(
            F.col("src_path").alias("path"), F.col("src_pos").alias("pos"), "reason")

    def clean(self) -> DataFrame:
        return self.spark.read.parquet(self.clean_path).select(*CLEAN_COLUMNS)


def build_clean(spark: SparkSession, landings: DataFrame, out_dir: str,
                export_csv: bool = True, single_csv: bool = False) -> CleanBuild:
    """Write the classified entries, the clean table and (optionally) its CSV export."""
    classified = classify_entries(current_parsed(landings)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("rejected")))
    build = CleanBuild(spark, out_dir, classified.schema)
    classified.write.mode("overwrite").partitionBy("outcome").parquet(build.entries_path)
    clean = dedup_last_wins(build.readings())
    clean.sortWithinPartitions("abbr", "timestamp_utc").write.mode("overwrite").parquet(build.clean_path)
    if export_csv:
        write_clean_csv(build.clean(), build.csv_path, single_file=single_csv)
    return build
