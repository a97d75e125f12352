"""Readings and means for every place (city, country, all) in every period (month, quarter, year)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.rounding import mean_of_units, to_units
from brume.operators.reports import Star
from brume.schemas import POLLUTANTS

PLACES = (["pays", "abbr"], ["pays"], [])
PERIODS = (["annee", "trimestre", "mois"], ["annee", "trimestre"], ["annee"])


def calendar_summary(star: Star) -> DataFrame:
    """One row per place and period with facts; columns above the row's level are null.

    Exact sums are first taken per city and month. All coarser rows add up
    those sums, so every fact weighs the same in each mean.
    """
    columns = {"aqi_moyen": (F.col("aqi").cast("long"), 0), **{f"avg_{p}": (to_units(F.col(p), 2), 2) for p in POLLUTANTS}}
    sums = [f(value).alias(f"{part}_{name}") for name, (value, _) in columns.items() for part, f in (("s", F.sum), ("n", F.count))]
    months = (star.facts.join(star.dim_date.select("date_id", "annee", "trimestre", "mois"), "date_id")
              .groupBy("ville_id", "annee", "trimestre", "mois").agg(F.count("*").alias("nb"), *sums)
              .join(star.dim_ville.select("ville_id", "pays", "abbr"), "ville_id"))
    sets = [[*place, *period] for place in PLACES for period in PERIODS]
    parts = [f"{part}_{name}" for name in columns for part in "sn"]
    total = months.groupingSets(sets, *sets[0]).agg(F.sum("nb").alias("nb_mesures"), *[F.sum(c).alias(c) for c in parts])
    return total.select(*sets[0], "nb_mesures", *[
        mean_of_units(F.col(f"s_{name}"), F.col(f"n_{name}"), decimals, 2).alias(name) for name, (_, decimals) in columns.items()])


# Reference SQL (DuckDB dialect): means are rounded half up with integer arithmetic.
CALENDAR_SUMMARY_SQL = """
SELECT v.pays, v.abbr, d.annee, d.trimestre, d.mois, count(*) AS nb_mesures,
       CAST((200 * sum(f.aqi) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS aqi_moyen,
       """ + ",\n       ".join(
    f"CASE WHEN count({p}) > 0 THEN CAST((2 * sum(CAST(round({p} * 100) AS BIGINT)) + count({p})) // (2 * count({p})) AS DOUBLE) / 100 END AS avg_{p}"
    for p in POLLUTANTS) + """
FROM fait_qualite_air f JOIN dim_ville v USING (ville_id) JOIN dim_date d USING (date_id)
GROUP BY GROUPING SETS (
    (v.pays, v.abbr, d.annee, d.trimestre, d.mois), (v.pays, v.abbr, d.annee, d.trimestre), (v.pays, v.abbr, d.annee),
    (v.pays, d.annee, d.trimestre, d.mois), (v.pays, d.annee, d.trimestre), (v.pays, d.annee),
    (d.annee, d.trimestre, d.mois), (d.annee, d.trimestre), (d.annee))"""
