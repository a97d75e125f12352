"""What a rebuild of the warehouse would change, per city and day, without changing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.operators.facts import MEASURES, MINUTE, facts_by_minute, valid_rows
from brume.operators.readings import RAW_STEPS_SQL
from brume.operators.reports import Star


def rebuild_preview(clean: DataFrame, star: Star) -> DataFrame:
    """Stored facts that a rebuild from ``clean`` keeps, revises or loses, and facts that it adds.

    Facts match by city code and minute. A rebuild from no clean rows leaves
    the warehouse alone, so every stored fact is then unchanged.
    """
    values = F.struct(*MEASURES)
    held = facts_by_minute(star.facts, star.dim_ville, star.dim_date, star.dim_heure).select(*MINUTE, values.alias("old"))
    valid = valid_rows(clean)
    if clean.isEmpty():
        fresh = held.withColumnRenamed("old", "new")
    else:
        fresh = valid.groupBy(*MINUTE).agg(F.min(F.struct("timestamp_utc", values.alias("values"))).alias("r")).select(*MINUTE, F.col("r.values").alias("new"))
    both = held.join(fresh, MINUTE, "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    return both.groupBy("abbr", "date_utc").agg(
        F.count_if(old).alias("stored"), F.count_if(new).alias("rebuilt"), F.count_if(old & new & same).alias("unchanged"),
        F.count_if(old & new & ~same).alias("revised"), F.count_if(old & ~new).alias("lost"), F.count_if(new & ~old).alias("added"))


_DIFFERENT = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in MEASURES)

# Reference SQL (DuckDB dialect), for landings with at least one usable reading.
REBUILD_PREVIEW_SQL = f"""WITH {RAW_STEPS_SQL},
n AS (
    SELECT *, true AS here FROM clean WHERE aqi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY timestamp_utc) = 1
),
o AS (
    SELECT v.abbr, d.date_utc, h.heure_utc, f.*, true AS here FROM fait_qualite_air f
    JOIN dim_ville v USING (ville_id) JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id)
)
SELECT coalesce(o.abbr, n.abbr) AS abbr, coalesce(o.date_utc, n.date_utc) AS date_utc,
       count(o.here) AS stored, count(n.here) AS rebuilt,
       count(*) FILTER (o.here AND n.here AND NOT ({_DIFFERENT})) AS unchanged,
       count(*) FILTER (o.here AND n.here AND ({_DIFFERENT})) AS revised,
       count(*) FILTER (o.here AND n.here IS NULL) AS lost, count(*) FILTER (n.here AND o.here IS NULL) AS added
FROM o FULL JOIN n ON o.abbr = n.abbr AND o.date_utc = n.date_utc AND o.heure_utc = n.heure_utc
GROUP BY ALL"""
