"""A folder of Parquet tables, one ``{name}.parquet`` (file or folder) per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brume.session import ensure_utc


class TableFolder:
    """Reads the tables of one folder by name."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_files(self) -> DataFrame:
        return self.read("raw_files").select("file_id", "path", "body", "landed_at")

    def aq_sites(self) -> DataFrame:
        return self.read("aq_sites").select("abbr", "ville", "pays", "latitude", "longitude")

    def fetch_attempts(self) -> DataFrame:
        return self.read("fetch_attempts")


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, empty before its first write. Any other read error is raised, so it stops the job."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
