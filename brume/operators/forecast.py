"""Forecast the next day's hourly PM2.5 of every location, and test past forecasts.

A forecast is the location's mean of the last two weeks, times how much its
hour of the day usually lies above or below its mean. Only readings of earlier
UTC dates count, so a forecast could have been made the evening before. Both
factors lean on the longer history where there are few readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days whose mean is the present level.
RECENT_DAYS = 14
#: Readings at the longer mean that are added to those of the last days, and to those of an hour of the day.
PRIOR_LEVEL = 3
PRIOR_HOUR = 3


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def expected_pm25(readings: DataFrame, asked: DataFrame) -> DataFrame:
    """``abbr``, ``day``, ``hour`` and ``forecast`` for each of ``asked`` (``abbr``, ``day``, ``hour``).

    ``day`` counts days since 1970. Readings are summed per location, day and
    hour first, so the windows that follow hold at most 24 rows a day. Locations
    without earlier readings get the mean of all others, or null if there is none.
    """
    cells = readings.groupBy("abbr", "day", "hour").agg(F.sum("pm2_5").alias("total"), F.count("pm2_5").alias("n")).unionByName(
        asked.distinct().select("abbr", "day", "hour", F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n")))
    cells, days = _sums(cells, "abbr", "day", "hour"), _sums(cells, "abbr", "day")
    before = lambda *by, first=Window.unboundedPreceding: Window.partitionBy(*by).orderBy("day").rangeBetween(first, -1)
    known = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0.0))
    hourly = cells.select("abbr", "day", "hour", known("total", before("abbr", "hour")).alias("hour_total"), known("n", before("abbr", "hour")).alias("hour_n"))
    # One row per day.
    everywhere = _sums(days, "day").select("day", F.try_divide(known("total", before()), known("n", before())).alias("overall"))
    recent = before("abbr", first=-RECENT_DAYS)
    levels = days.select("abbr", "day", known("total", recent).alias("new_total"), known("n", recent).alias("new_n"),
                         F.try_divide(known("total", before("abbr")), known("n", before("abbr"))).alias("own")).join(everywhere, "day")
    mean = F.coalesce("own", "overall")
    level = (F.col("new_total") + PRIOR_LEVEL * mean) / (F.col("new_n") + PRIOR_LEVEL)
    shape = F.coalesce(F.try_divide(F.col("hour_total") + PRIOR_HOUR * mean, (F.col("hour_n") + PRIOR_HOUR) * mean), F.lit(1.0))
    return asked.distinct().join(hourly, ["abbr", "day", "hour"]).join(levels, ["abbr", "day"]).select(
        "abbr", "day", "hour", F.greatest(level * shape, F.when(mean.isNotNull(), 0.0)).alias("forecast"))


def forecast_pm25(clean: DataFrame, test_days: int = 30) -> DataFrame:
    """``abbr``, ``timestamp_utc``, ``pm2_5`` and ``forecast`` of every reading of the last days, and of the next date's hours.

    The next date is the one after the latest reading's; its ``pm2_5`` is null.
    ``clean`` should be a stored table, as it is read several times.
    """
    at = F.col("timestamp_utc")
    readings = clean.where(F.col("pm2_5").isNotNull()).select(
        "abbr", "timestamp_utc", "pm2_5", F.unix_date(F.to_date(at)).alias("day"), F.hour(at).alias("hour"))
    # Without readings, nothing is later than null and no location is left.
    last = F.timestamp_micros(F.lit(readings.agg(F.unix_micros(F.max("timestamp_utc"))).first()[0]).cast("long"))
    tested = readings.where(at > last - F.make_dt_interval(F.lit(test_days)))
    ahead = readings.select("abbr").distinct().select(
        "abbr", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.date_add(F.to_date(last), 1).alias("date"))
    ahead = ahead.select("abbr", (F.col("date").cast("timestamp") + F.make_dt_interval(hours=F.col("hour"))).alias("timestamp_utc"),
                         F.lit(None).cast("double").alias("pm2_5"), F.unix_date("date").alias("day"), "hour")
    rows = tested.unionByName(ahead)
    return rows.join(expected_pm25(readings, rows.select("abbr", "day", "hour")), ["abbr", "day", "hour"]).select(
        "abbr", "timestamp_utc", "pm2_5", "forecast")
