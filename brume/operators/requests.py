"""The collector's request log: run summaries and failed requests.

A request is a distinct (``run_id``, ``file_name``); the log has one line per
attempt and some lines repeat identically. A request is skipped when it has a
``skipped`` line, succeeded when it has an ``ok`` attempt, and failed
otherwise. The flags are ``bool_or`` aggregates, which repeated lines cannot
change, so the log is not deduplicated first; both levels of aggregation
combine map-side, so one large run does not load a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["run_id", "file_name"]


def request_outcomes(log: DataFrame) -> DataFrame:
    """One row per request: run kind and whether it was skipped or succeeded."""
    return (log.groupBy(*REQUEST)
            .agg(F.max("run_kind").alias("run_kind"),
                 F.bool_or(F.col("status") == "skipped").alias("skipped"),
                 F.bool_or(F.col("status") == "ok").alias("ok")))


def summarise_requests(requests: DataFrame) -> DataFrame:
    """Per run: planned, succeeded, failed and skipped requests."""
    skipped = F.coalesce(F.col("skipped"), F.lit(False))
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (requests.groupBy("run_id")
            .agg(F.max("run_kind").alias("run_kind"),
                 F.count(F.lit(1)).cast("long").alias("planned"),
                 F.count_if(~skipped & ok).cast("long").alias("succeeded"),
                 F.count_if(~skipped & ~ok).cast("long").alias("failed"),
                 F.count_if(skipped).cast("long").alias("skipped")))


def run_summary(log: DataFrame) -> DataFrame:
    return summarise_requests(request_outcomes(log))


def failed_requests(log: DataFrame) -> DataFrame:
    """Requests without an ``ok`` or ``skipped`` line, with their last attempt's outcome."""
    last = F.struct("status", "http_status", "abbr", "range_start", "range_end")
    per_request = (log.groupBy(*REQUEST)
                   .agg(F.bool_or(F.col("status").isin("ok", "skipped")).alias("done"),
                        F.count_distinct("attempt").cast("int").alias("attempts"),
                        F.max_by(last, F.col("attempt")).alias("last")))
    return (per_request.where(~F.coalesce(F.col("done"), F.lit(False)))
            .select("run_id", "file_name",
                    F.col("last.abbr").alias("abbr"),
                    F.col("last.range_start").alias("range_start"),
                    F.col("last.range_end").alias("range_end"),
                    "attempts",
                    F.col("last.status").alias("last_status"),
                    F.col("last.http_status").alias("last_http_status")))


# Reference SQL (DuckDB dialect) over the request log ``fetch_attempts``.
RUN_SUMMARY_SQL = """
WITH requests AS (
    SELECT run_id, file_name, max(run_kind) AS run_kind,
           bool_or(status = 'skipped') AS skipped, bool_or(status = 'ok') AS ok
    FROM fetch_attempts GROUP BY run_id, file_name
)
SELECT run_id, max(run_kind) AS run_kind, CAST(count(*) AS BIGINT) AS planned,
       CAST(count(*) FILTER (WHERE NOT skipped AND ok) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE NOT skipped AND NOT ok) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS skipped
FROM requests GROUP BY run_id"""

FAILED_REQUESTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM fetch_attempts),
requests AS (
    SELECT run_id, file_name,
           bool_or(status IN ('ok', 'skipped')) AS done,
           CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
           arg_max({'status': status, 'http': http_status, 'abbr': abbr,
                    'rs': range_start, 're': range_end}, attempt) AS last
    FROM lines GROUP BY run_id, file_name
)
SELECT run_id, file_name, last.abbr AS abbr,
       CAST(last.rs AS TIMESTAMP) AS range_start, CAST(last.re AS TIMESTAMP) AS range_end,
       attempts, last.status AS last_status, last.http AS last_http_status
FROM requests WHERE NOT done"""
