"""Load into the warehouse only what has changed in the clean table.

The content sums of each month (see :mod:`brume.operators.fingerprint`) are
compared with those stored after the last load. Only months that differ are
loaded, and the new sums are stored only after the load returns, so a failed load
is retried on the next run. All months together give the table's digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.jobs.load import load_warehouse
from brume.operators.fingerprint import content_sums, fingerprint_of
from brume.sinks.warehouse import MONTH, Warehouse
from brume.sources.tables import stored

_SUMS = T.StructType([
    T.StructField("part", T.StringType()), T.StructField("n_rows", T.LongType()),
    *[T.StructField(f"s{i}", T.DecimalType(38, 0)) for i in range(4)], T.StructField("stored_at", T.TimestampType()),
])


@dataclass
class SyncResult:
    digest: str
    changed: bool
    facts_inserted: int
    months: tuple[str, ...] = ()


def last_sums(spark: SparkSession, state_path: str) -> DataFrame:
    """The sums stored last, one row per month; none before the first load."""
    kept = stored(spark, state_path, _SUMS)
    last = kept.agg(F.max("stored_at")).first()[0]
    return kept.where(F.col("stored_at") == F.lit(last)).drop("stored_at") if last else kept.where("false").drop("stored_at")


def sync_if_changed(spark: SparkSession, clean: DataFrame, wh: Warehouse, work_dir: str,
                    last_digest: str | None = None, state_path: str | None = None) -> SyncResult:
    """Compare digests, load the months that changed, then store the new sums.

    ``last_digest`` overrides the stored one; if both differ, all months are
    loaded. Without clean rows nothing is loaded and what is stored stays.
    """
    content_sums(clean, F.date_format("date_utc", MONTH)).write.parquet(f"{work_dir}/sums")
    now = spark.read.schema(T.StructType(_SUMS[:-1])).parquet(f"{work_dir}/sums")
    digest, n_rows = fingerprint_of(now).first()
    before = last_sums(spark, state_path) if state_path else now.where("false")
    known = fingerprint_of(before).first()["digest"] if not before.isEmpty() else None
    last_digest = last_digest or known
    changed = last_digest != digest
    if not changed or n_rows == 0:
        return SyncResult(digest, changed, 0)
    differ = now.exceptAll(before) if last_digest == known else now
    months = tuple(sorted(r["part"] or "" for r in differ.select("part").collect()))
    part = clean.where(F.coalesce(F.date_format("date_utc", MONTH), F.lit("")).isin(list(months)))
    report = load_warehouse(spark, part, wh, f"{work_dir}/load")
    if state_path:
        now.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(state_path)
    return SyncResult(digest, True, report.inserted, months)
