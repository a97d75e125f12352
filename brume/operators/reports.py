"""The warehouse reports.

Each report aggregates the facts by surrogate key first, so the partial
aggregation runs map-side and a city holding a large share of the facts is
reduced before any shuffle; dimensions are joined to the small aggregated
result. All sums are of whole numbers, so they can be added up in any order, and
no report sorts the facts. Orderings are part of the result, and ties are broken
by name and date so the output is deterministic.

A report alone reads the columns that it needs. For all of them together,
:meth:`Star.condensed` sums the facts once, per city, date and AQI.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.functions import timeparts as tp
from brume.functions.rounding import mean_of_units, to_units
from brume.schemas import POLLUTANTS


def _sums(facts: DataFrame) -> DataFrame:
    """Each fact as sums over one reading: ``n``, pollutants in hundredths, and products of PM2.5 and PM10."""
    has = set(facts.columns)
    sums = {"n": F.lit(1).cast("long")}
    for p in (p for p in POLLUTANTS if p in has):
        sums |= {f"s_{p}": to_units(F.col(p), 2), f"n_{p}": F.col(p).isNotNull().cast("long")}
    if {"pm2_5", "pm10"} <= has:
        both = F.col("pm2_5").isNotNull() & F.col("pm10").isNotNull()
        x, y = (F.when(both, to_units(F.col(p), 2)).cast("decimal(18,0)") for p in ("pm2_5", "pm10"))
        sums |= {"pairs": both.cast("long"), "x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    return facts.select(*[c for c in ("ville_id", "date_id", "heure_id", "aqi") if c in has], *[c.alias(name) for name, c in sums.items()])


def _minute(date_utc: str = "date_utc", heure_utc: str = "heure_utc") -> Column:
    """Minutes since 1970 of a date and an HH:mm: a number, so its maximum needs no sorting."""
    return F.unix_date(date_utc).cast("long") * 1440 + tp.hhmm_hour(F.col(heure_utc)) * 60 + tp.hhmm_minute(F.col(heure_utc))


@dataclass
class Star:
    """The four warehouse tables, and the facts summed by city, date and AQI if :meth:`condensed`."""

    facts: DataFrame
    dim_ville: DataFrame
    dim_date: DataFrame
    dim_heure: DataFrame
    summed: DataFrame | None = None

    @classmethod
    def of(cls, facts: DataFrame, dim_ville: DataFrame, dim_date: DataFrame,
           dim_heure: DataFrame) -> "Star":
        return cls(facts, dim_ville, dim_date, dim_heure)

    def condensed(self, path: str) -> "Star":
        """The same warehouse with sums stored at ``path``, a new folder, from one scan of the facts."""
        times = self.dim_heure.select("heure_id", "periode_journee", (tp.hhmm_hour(F.col("heure_utc")) * 60 + tp.hhmm_minute(F.col("heure_utc"))).alias("time"))
        each, keys = _sums(self.facts), ["ville_id", "date_id", "aqi", "heure_id"]
        names = [c for c in each.columns if c not in keys]
        by = each.join(times, "heure_id", "left").groupBy("ville_id", "date_id", "aqi", "periode_journee")
        by.agg(F.max("time").alias("time"), *[F.sum(c).alias(c) for c in names]).write.parquet(path)
        return replace(self, summed=self.facts.sparkSession.read.parquet(path))

    def sums(self) -> DataFrame:
        """The facts as sums, one row for each or for many."""
        return _sums(self.facts) if self.summed is None else self.summed

    def last_minutes(self) -> DataFrame:
        """``ville_id`` and ``minute``, that of the city's newest fact."""
        dates = self.dim_date.select("date_id", F.unix_date("date_utc").cast("long").alias("day"))
        if self.summed is not None:
            return self.summed.where("time is not null").join(dates, "date_id").groupBy("ville_id").agg(F.max(F.col("day") * 1440 + F.col("time")).alias("minute"))
        timed = self.facts.join(self.dim_date, "date_id").join(self.dim_heure, "heure_id")
        return timed.groupBy("ville_id").agg(F.max(_minute()).alias("minute"))


def total_readings(star: Star) -> DataFrame:
    return star.sums().agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"))


def readings_per_city(star: Star) -> DataFrame:
    per_id = star.sums().groupBy("ville_id").agg(F.sum("n").alias("nb_mesures"))
    return (per_id.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id")
            .select("ville", "abbr", F.col("nb_mesures").cast("long").alias("nb_mesures"))
            .orderBy("ville", "abbr"))


def date_coverage(star: Star) -> DataFrame:
    dates = star.sums().select("date_id").distinct()
    return (dates.join(star.dim_date.select("date_id", "date_utc"), "date_id")
            .agg(F.min("date_utc").alias("min_date"), F.max("date_utc").alias("max_date")))


LATEST = ["aqi", "pm2_5", "pm10", "no2", "o3"]


def latest_readings(star: Star) -> DataFrame:
    """Each city's fact with the greatest (date, HH:mm), compared by value, never by id."""
    timed = (star.facts.select("ville_id", "date_id", "heure_id", *LATEST)
             .join(star.dim_date.select("date_id", "date_utc"), "date_id")
             .join(star.dim_heure.select("heure_id", "heure_utc"), "heure_id"))
    newest = timed.withColumn("minute", _minute()).join(star.last_minutes(), ["ville_id", "minute"])
    return (newest.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id")
            .select("ville", "abbr", "date_utc", "heure_utc", *LATEST)
            .orderBy("ville", "abbr"))


def pollutant_means(star: Star) -> DataFrame:
    """Mean of each pollutant per city, from exact sums of hundredths, rounded half up."""
    per_id = star.sums().groupBy("ville_id").agg(*[F.sum(f"{kind}_{p}").alias(f"{kind}_{p}") for p in POLLUTANTS for kind in "sn"])
    return (per_id.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id")
            .select("ville", "abbr",
                    *[mean_of_units(F.col(f"s_{p}"), F.col(f"n_{p}"), 2, 2).alias(f"avg_{p}")
                      for p in POLLUTANTS])
            .orderBy("ville", "abbr"))


def aqi_distribution(star: Star) -> DataFrame:
    per_id = star.sums().groupBy("ville_id", "aqi").agg(F.sum("n").alias("nb"))
    return (per_id.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id")
            .select("ville", "abbr", F.col("aqi").cast("smallint").alias("aqi"),
                    F.col("nb").cast("long").alias("nb"))
            .orderBy("ville", "aqi", "abbr"))


def daily_city_aqi(star: Star) -> DataFrame:
    """Sum and count of AQI per city name and date (cities sharing a name merge)."""
    per_ids = star.sums().groupBy("ville_id", "date_id").agg(F.sum(F.col("aqi") * F.col("n")).cast("long").alias("s"), F.sum("n").alias("n"))
    return (per_ids.join(star.dim_ville.select("ville_id", "ville"), "ville_id")
            .join(star.dim_date.select("date_id", "date_utc"), "date_id")
            .groupBy("ville", "date_utc")
            .agg(F.sum("s").cast("long").alias("s"), F.sum("n").cast("long").alias("n")))


def rank_worst_days(daily: DataFrame, threshold: float = 3.0, limit: int = 10) -> DataFrame:
    """City-days whose exact mean AQI reaches ``threshold``, worst first, top ``limit``.

    The filter is on the exact mean (sum >= threshold * count); the ranking is
    on the mean rounded half up to one decimal, then name and date.
    """
    kept = daily.where(F.col("s") >= F.lit(threshold) * F.col("n"))
    ranked = kept.select("ville", "date_utc",
                         mean_of_units(F.col("s"), F.col("n"), 0, 1).alias("aqi_moyen"))
    return ranked.orderBy(F.col("aqi_moyen").desc(), F.col("ville").asc(),
                          F.col("date_utc").asc()).limit(limit)


def worst_days(star: Star, threshold: float = 3.0, limit: int = 10) -> DataFrame:
    return rank_worst_days(daily_city_aqi(star), threshold, limit)


def aqi_by_day_period(star: Star) -> DataFrame:
    totals = [F.sum(F.col("aqi") * F.col("n")).cast("long").alias("s"), F.sum("n").cast("long").alias("n")]
    if star.summed is None:
        per_id = star.sums().groupBy("heure_id").agg(*totals)
        per_id = per_id.join(star.dim_heure.select("heure_id", "periode_journee"), "heure_id")
        per_period = per_id.groupBy("periode_journee").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    else:
        per_period = star.summed.where("time is not null").groupBy("periode_journee").agg(*totals)
    return (per_period.select("periode_journee", F.col("n").alias("nb"),
                              mean_of_units(F.col("s"), F.col("n"), 0, 2).alias("aqi_moy"))
            .orderBy(F.col("aqi_moy").desc(), F.col("periode_journee").asc()))


def pm_correlation(star: Star) -> DataFrame:
    """Population Pearson correlation of PM2.5 and PM10 per city name, to 3 decimals.

    Null for a single pair or a constant series. Sums of products of whole
    hundredths are exact, so a constant series has a variance of exactly 0.
    """
    names = ["pairs", "x", "y", "xx", "yy", "xy"]
    total = lambda rows, *by: rows.groupBy(*by).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in names])
    per_id = total(star.sums(), "ville_id").where("pairs > 0").join(star.dim_ville.select("ville_id", "ville"), "ville_id")
    spread = lambda product, a, b: F.col("pairs") * F.col(product) - F.col(a) * F.col(b)
    moments = total(per_id, "ville").select("ville", spread("xy", "x", "y").alias("cov"), spread("xx", "x", "x").alias("vx"), spread("yy", "y", "y").alias("vy"))
    corr = F.try_divide(F.col("cov").cast("double"), F.sqrt(F.col("vx").cast("double")) * F.sqrt(F.col("vy").cast("double")))
    return moments.select(
        "ville",
        F.when((F.col("vx") > 0) & (F.col("vy") > 0),
               F.round(F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)), 3)).alias("corr_pm"),
    ).orderBy("ville")


def latest_by_max_ids(star: Star) -> DataFrame:
    """The legacy report: facts at their city's largest date id and largest time id, each on its own."""
    maxima = star.facts.groupBy("ville_id").agg(F.max("date_id").alias("date_id"),
                                                F.max("heure_id").alias("heure_id"))
    hits = star.facts.join(maxima, ["ville_id", "date_id", "heure_id"], "left_semi")
    return (hits.join(star.dim_ville.select("ville_id", "ville", "abbr"), "ville_id")
            .join(star.dim_date.select("date_id", "date_utc"), "date_id")
            .join(star.dim_heure.select("heure_id", "heure_utc"), "heure_id")
            .select("ville", "abbr", "date_utc", "heure_utc", *LATEST)
            .orderBy("ville", "abbr"))


def all_reports(star: Star, threshold: float = 3.0, limit: int = 10) -> dict[str, DataFrame]:
    return {
        "total_readings": total_readings(star),
        "readings_per_city": readings_per_city(star),
        "date_coverage": date_coverage(star),
        "latest_readings": latest_readings(star),
        "pollutant_means": pollutant_means(star),
        "aqi_distribution": aqi_distribution(star),
        "worst_days": worst_days(star, threshold, limit),
        "aqi_by_day_period": aqi_by_day_period(star),
        "pm_correlation": pm_correlation(star),
    }


#: The columns by which each report's rows are ordered, ``-`` for descending.
LINE_ORDER = {
    "total_readings": ["total"],
    "readings_per_city": ["ville", "abbr"],
    "date_coverage": ["min_date"],
    "latest_readings": ["ville", "abbr"],
    "pollutant_means": ["ville", "abbr"],
    "aqi_distribution": ["ville", "aqi", "abbr"],
    "worst_days": ["-aqi_moyen", "ville", "date_utc"],
    "aqi_by_day_period": ["-aqi_moy", "periode_journee"],
    "pm_correlation": ["ville"],
}


def warehouse_reports(star: Star) -> DataFrame:
    """All nine reports as one table of values: report, line, field, and the value as ``number`` or ``text``.

    Reports hold a few rows per city at most, so one task numbers the lines of each.
    """
    out = None
    for name, report in all_reports(star).items():
        order = [F.col(c[1:]).desc() if c[0] == "-" else F.col(c) for c in LINE_ORDER[name]]
        numeric = {f.name for f in report.schema if isinstance(f.dataType, T.NumericType)}
        values = F.array(*[F.struct(
            F.lit(c).alias("field"),
            (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if c in numeric else F.col(c)).cast("string").alias("text")) for c in report.columns])
        lines = report.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("line"), values.alias("values"))
        lines = lines.select(F.lit(name).alias("report"), "line", F.inline("values"))
        out = lines if out is None else out.unionByName(lines)
    return out


# Reference SQL (DuckDB dialect) over the stored tables. Rounded means use
# integer arithmetic: half up of s / n to d decimals is (2 * s * 10^d + n) // (2 * n).
TOTAL_READINGS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total FROM fait_qualite_air"

READINGS_PER_CITY_SQL = """
SELECT v.ville, v.abbr, CAST(count(*) AS BIGINT) AS nb_mesures
FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
GROUP BY v.ville_id, v.ville, v.abbr ORDER BY v.ville, v.abbr"""

DATE_COVERAGE_SQL = """
SELECT min(d.date_utc) AS min_date, max(d.date_utc) AS max_date
FROM fait_qualite_air f JOIN dim_date d USING (date_id)"""

LATEST_READINGS_SQL = """
SELECT ville, abbr, date_utc, heure_utc, aqi, pm2_5, pm10, no2, o3 FROM (
    SELECT v.ville, v.abbr, d.date_utc, h.heure_utc, f.aqi, f.pm2_5, f.pm10, f.no2, f.o3,
           row_number() OVER (PARTITION BY f.ville_id ORDER BY d.date_utc DESC, h.heure_utc DESC) AS rn
    FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
    JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id))
WHERE rn = 1 ORDER BY ville, abbr"""

POLLUTANT_MEANS_SQL = """
WITH sums AS (
    SELECT f.ville_id, """ + ",\n           ".join(
    f"sum(CAST(round({p} * 100) AS BIGINT)) AS s_{p}, count({p}) AS n_{p}" for p in POLLUTANTS) + """
    FROM fait_qualite_air f GROUP BY f.ville_id
)
SELECT v.ville, v.abbr, """ + ",\n       ".join(
    f"CASE WHEN n_{p} > 0 THEN CAST((2 * s_{p} + n_{p}) // (2 * n_{p}) AS DOUBLE) / 100 END AS avg_{p}"
    for p in POLLUTANTS) + """
FROM sums JOIN dim_ville v USING (ville_id) ORDER BY v.ville, v.abbr"""

AQI_DISTRIBUTION_SQL = """
SELECT v.ville, v.abbr, f.aqi, CAST(count(*) AS BIGINT) AS nb
FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
GROUP BY v.ville_id, v.ville, v.abbr, f.aqi ORDER BY v.ville, f.aqi, v.abbr"""

WORST_DAYS_SQL = """
WITH daily AS (
    SELECT v.ville, d.date_utc, CAST(sum(f.aqi) AS BIGINT) AS s, count(*) AS n
    FROM fait_qualite_air f JOIN dim_ville v USING (ville_id) JOIN dim_date d USING (date_id)
    GROUP BY v.ville, d.date_utc
)
SELECT ville, date_utc, CAST((20 * s + n) // (2 * n) AS DOUBLE) / 10 AS aqi_moyen
FROM daily WHERE s >= 3 * n
ORDER BY aqi_moyen DESC, ville, date_utc LIMIT 10"""

AQI_BY_DAY_PERIOD_SQL = """
WITH per AS (
    SELECT h.periode_journee, CAST(sum(f.aqi) AS BIGINT) AS s, count(*) AS n
    FROM fait_qualite_air f JOIN dim_heure h USING (heure_id) GROUP BY h.periode_journee
)
SELECT periode_journee, CAST(n AS BIGINT) AS nb, CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100 AS aqi_moy
FROM per ORDER BY aqi_moy DESC, periode_journee"""

PM_CORRELATION_SQL = """
WITH m AS (
    SELECT v.ville, count(*) AS n, covar_pop(f.pm2_5, f.pm10) AS c,
           stddev_pop(f.pm2_5) AS sx, stddev_pop(f.pm10) AS sy
    FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
    WHERE f.pm2_5 IS NOT NULL AND f.pm10 IS NOT NULL GROUP BY v.ville
)
SELECT ville, CASE WHEN n > 1 AND sx > 0 AND sy > 0
                   THEN round(greatest(-1.0, least(1.0, c / (sx * sy))), 3) END AS corr_pm
FROM m ORDER BY ville"""

LATEST_BY_MAX_IDS_SQL = """
SELECT v.ville, v.abbr, d.date_utc, h.heure_utc, f.aqi, f.pm2_5, f.pm10, f.no2, f.o3
FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id)
WHERE (f.ville_id, f.date_id, f.heure_id) IN (
    SELECT (ville_id, max(date_id), max(heure_id)) FROM fait_qualite_air GROUP BY ville_id)
ORDER BY v.ville, v.abbr"""
