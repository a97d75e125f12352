"""Find hours without readings, and plan the history requests that would fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.readings import RAW_STEPS_SQL


def gap_requests(clean: DataFrame, sites: DataFrame, log: DataFrame) -> DataFrame:
    """One request per location and unbroken run of missing hours within a UTC month.

    The window reaches from the first to the last hour that ``log`` requested.
    Gaps lie between neighbouring covered hours, so complete hours are never
    listed and compared; the hours just outside the window close it.
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600).cast("long")
    first, last = log.agg(F.min(hour(F.col("range_start"))), F.max(hour(F.col("range_start")))).first()
    if first is None:
        first, last = 0, -1
    outside = sites.select("abbr", F.explode(F.array(F.lit(first - 1), F.lit(last + 1))).alias("hour"))
    covered = clean.select("abbr", hour(F.col("timestamp_utc")).alias("hour")).where(F.col("hour").between(first, last))
    seen = covered.join(sites.select("abbr"), "abbr", "left_semi").unionByName(outside).distinct()
    order = Window.partitionBy("abbr").orderBy("hour")
    gaps = seen.select("abbr", (F.col("hour") + 1).alias("start"), (F.lead("hour").over(order) - 1).alias("end")).where("start <= end")
    day = lambda h: F.date_from_unix_date(F.floor(F.col(h) / 24).cast("int"))
    months = gaps.select("*", F.explode(F.sequence(F.trunc(day("start"), "month"), F.trunc(day("end"), "month"), F.expr("interval 1 month"))).alias("month"))
    hours = lambda d: F.unix_date(d).cast("long") * 24
    cut = months.select("abbr", F.greatest("start", hours(F.col("month"))).alias("start"),
                        F.least("end", hours(F.add_months("month", 1)) - 1).alias("end"))
    begin, stop = F.col("start") * 3600, F.col("end") * 3600 + 3599
    return cut.join(sites.select("abbr", "latitude", "longitude"), "abbr").select(
        "abbr", "latitude", "longitude", F.timestamp_seconds(begin).alias("range_start"), F.timestamp_seconds(stop).alias("range_end"),
        begin.alias("start_epoch"), stop.alias("end_epoch"), (F.col("end") - F.col("start") + 1).alias("n_hours"))


# Reference SQL (DuckDB dialect): every missing hour is listed, then neighbours are grouped.
GAP_REQUESTS_SQL = f"""WITH {RAW_STEPS_SQL},
hours AS (
    SELECT unnest(range(min(epoch(range_start)::BIGINT) // 3600, max(epoch(range_start)::BIGINT) // 3600 + 1)) AS hour FROM fetch_attempts
),
missing AS (
    SELECT abbr, latitude, longitude, hour, date_trunc('month', make_timestamp(hour * 3600000000)) AS month FROM aq_sites CROSS JOIN hours
    WHERE (abbr, hour) NOT IN (SELECT (abbr, epoch(timestamp_utc)::BIGINT // 3600) FROM clean WHERE abbr IS NOT NULL)
),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY abbr, month ORDER BY hour) AS run FROM missing)
SELECT abbr, latitude, longitude, make_timestamp(min(hour) * 3600000000) AS range_start,
       make_timestamp((max(hour) * 3600 + 3599) * 1000000) AS range_end,
       min(hour) * 3600 AS start_epoch, max(hour) * 3600 + 3599 AS end_epoch, count(*) AS n_hours
FROM runs GROUP BY abbr, latitude, longitude, month, run"""
