"""Export warehouse rows to an external SQL database over JDBC.

Spark's JDBC writer has no conflict clause, so rows whose key the target
already holds are removed first with an anti-join against the target's keys,
read in parallel slices of a numeric key column. Inserts go in batches
(``batchsize``, 5,000 rows by default). Dimensions are exported before facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.schemas import DIMENSION_KEYS, WAREHOUSE_TABLES

BATCH_ROWS = 5000

EXPORT_KEYS = {
    "dim_ville": ["abbr"],
    "dim_date": ["date_utc"],
    "dim_heure": ["heure_utc"],
    "fait_qualite_air": ["ville_id", "date_id", "heure_id"],
}
SPLIT_COLUMN = {name: ids for name, (_, ids) in DIMENSION_KEYS.items()}
SPLIT_COLUMN["fait_qualite_air"] = "date_id"


def target_keys(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                partitions: int = 8) -> DataFrame:
    """The key columns the target table holds, read in ``partitions`` slices."""
    keys = ", ".join(EXPORT_KEYS[table])
    split = SPLIT_COLUMN[table]
    query = f"(SELECT {keys}, {split} AS split_key FROM {table}) held"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, query, properties=properties).drop("split_key")
    return spark.read.jdbc(url, query, column="split_key", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties).drop("split_key")


def export_new_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str], staging: str,
                    batchsize: int = BATCH_ROWS) -> DataFrame:
    """Append the rows whose key the target does not hold; returns those rows.

    They are stored at ``staging`` first: once sent, the target holds them.
    """
    spark = rows.sparkSession
    fresh = rows.join(target_keys(spark, url, table, properties), EXPORT_KEYS[table], "left_anti")
    fresh.select(*[f.name for f in WAREHOUSE_TABLES[table].fields]).write.parquet(staging)
    ordered = spark.read.schema(WAREHOUSE_TABLES[table]).parquet(staging)
    ordered.write.option("batchsize", batchsize).jdbc(url, table, mode="append", properties=properties)
    return ordered


def export_warehouse(tables: dict[str, DataFrame], url: str, properties: dict[str, str], work_dir: str,
                     batchsize: int = BATCH_ROWS) -> dict[str, int]:
    """Export new dimension rows, then new facts; returns the rows sent per table. ``work_dir`` is a new folder."""
    sent = {}
    for name in ["dim_ville", "dim_date", "dim_heure", "fait_qualite_air"]:
        out = export_new_rows(tables[name].select(*[F.col(f.name) for f in WAREHOUSE_TABLES[name].fields]),
                              url, name, properties, f"{work_dir}/{name}", batchsize)
        sent[name] = out.count()
    return sent
