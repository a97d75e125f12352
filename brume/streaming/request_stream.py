"""Keep per-run request counts current from a stream of request-log lines.

Each micro-batch reduces its lines to per-request flags (skipped, ok) and
appends them; nothing stored is read or rewritten. Flags merge with
``bool_or``, so repeated lines, lines of a run spread over batches and a
replayed batch all give the same counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brume.operators.requests import REQUEST, request_outcomes, summarise_requests
from brume.schemas import FETCH_ATTEMPTS
from brume.sources.tables import stored

OUTCOMES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("skipped", T.BooleanType()),
    T.StructField("ok", T.BooleanType()),
])


@dataclass
class RequestState:
    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        return f"{self.root}/requests"

    def summary(self) -> DataFrame:
        """Planned, succeeded, failed and skipped requests of each run so far."""
        flags = stored(self.spark, self.path, OUTCOMES).groupBy(*REQUEST).agg(
            F.max("run_kind").alias("run_kind"), F.bool_or("skipped").alias("skipped"), F.bool_or("ok").alias("ok"))
        return summarise_requests(flags)


def apply_lines(state: RequestState, lines: DataFrame) -> None:
    request_outcomes(lines).write.mode("append").parquet(state.path)


def request_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_ATTEMPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_request_stream(lines: DataFrame, state: RequestState, checkpoint: str,
                         available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: apply_lines(state, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
