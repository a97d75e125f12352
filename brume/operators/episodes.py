"""Episodes of lasting bad air: unbroken runs of readings at or above an AQI level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.functions import timeparts as tp
from brume.operators.reports import Star

def bad_air_episodes(star: Star, threshold: int = 3, max_gap: int = 60) -> DataFrame:
    """Each longest run of a city's successive facts with an AQI of ``threshold`` or more.

    Successive facts are at most ``max_gap`` minutes apart (below 28 days).
    Runs are found per city and month, so a city with a long history is spread
    over many tasks. Only runs that touch the first or last fact of a month can
    go on in the next one; those, two a month at most, are then joined up.
    """
    minute = (F.unix_date("date_utc").cast("long") * 1440 + tp.hhmm_hour(F.col("heure_utc")) * 60
              + tp.hhmm_minute(F.col("heure_utc")))
    timed = (star.facts.select("ville_id", "date_id", "heure_id", "aqi", "pm2_5")
             .join(star.dim_date.select("date_id", "date_utc"), "date_id")
             .join(star.dim_heure.select("heure_id", "heure_utc"), "heure_id")
             .select("ville_id", F.trunc("date_utc", "month").alias("month"), minute.alias("at"), "aqi", "pm2_5"))
    month = Window.partitionBy("ville_id", "month").orderBy("at")
    bad = F.col("aqi") >= threshold
    follows = F.coalesce(F.lag(bad).over(month) & (F.col("at") - F.lag("at").over(month) <= max_gap), F.lit(False))
    marked = timed.select("*", F.lag("at").over(month).isNull().alias("first"), F.lead("at").over(month).isNull().alias("last"),
                          F.when(follows, 0).otherwise(1).alias("new"))
    runs = (marked.withColumn("run", F.sum("new").over(month)).where(bad)
            .groupBy("ville_id", "month", "run")
            .agg(F.count("*").alias("n"), F.sum("aqi").alias("aqi_sum"), F.max("aqi").alias("aqi_max"), F.max("pm2_5").alias("pm2_5_max"),
                 F.min("at").alias("start"), F.max("at").alias("end"), F.bool_or("first").alias("first"), F.bool_or("last").alias("last")))
    city = Window.partitionBy("ville_id").orderBy("start")
    goes_on = F.coalesce(F.col("first") & F.lag("last").over(city) & (F.col("start") - F.lag("end").over(city) <= max_gap), F.lit(False))
    edges = runs.where(F.col("first") | F.col("last")).withColumn("new", F.when(goes_on, 0).otherwise(1))
    joined = edges.withColumn("run", F.sum("new").over(city)).groupBy("ville_id", "run").agg(
        F.sum("n").alias("n"), F.sum("aqi_sum").alias("aqi_sum"), F.max("aqi_max").alias("aqi_max"),
        F.max("pm2_5_max").alias("pm2_5_max"), F.min("start").alias("start"), F.max("end").alias("end"))
    columns = ["ville_id", "n", "aqi_sum", "aqi_max", "pm2_5_max", "start", "end"]
    episodes = runs.where(~F.col("first") & ~F.col("last")).select(*columns).unionByName(joined.select(*columns))
    time = lambda at: F.timestamp_seconds(F.col(at) * 60)
    return episodes.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id").select(
        "ville", "abbr", time("start").alias("start_utc"), time("end").alias("end_utc"), F.col("n").alias("n_readings"),
        "aqi_max", (F.col("aqi_sum") / F.col("n")).alias("aqi_mean"), "pm2_5_max")


# Reference SQL (DuckDB dialect) over the stored tables.
BAD_AIR_EPISODES_SQL = """
WITH timed AS (
    SELECT f.ville_id, v.ville, v.abbr, d.date_utc + CAST(h.heure_utc || ':00' AS TIME) AS moment, f.aqi, f.pm2_5
    FROM fait_qualite_air f JOIN dim_ville v USING (ville_id) JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id)
),
marked AS (
    SELECT *, CASE WHEN lag(aqi) OVER w >= 3 AND moment - lag(moment) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS new
    FROM timed WINDOW w AS (PARTITION BY ville_id ORDER BY moment)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY ville_id ORDER BY moment) AS run FROM marked)
SELECT ville, abbr, min(moment) AS start_utc, max(moment) AS end_utc, count(*) AS n_readings, max(aqi) AS aqi_max,
       sum(aqi) / count(*) AS aqi_mean, max(pm2_5) AS pm2_5_max
FROM numbered WHERE aqi >= 3 GROUP BY ville_id, ville, abbr, run"""
