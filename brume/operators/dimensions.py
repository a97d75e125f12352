"""The three warehouse dimensions, built from clean readings or extended.

``dim_ville`` has one row per city code with the attributes of its earliest
reading; ``dim_date`` one row per observed date with calendar parts and French
names; ``dim_heure`` one row per observed HH:mm with hour, minute and period
of the day. Only observed values appear; there is no gap filling.

Ids are dense ranks of the natural key. Extending a stored dimension adds only
unseen keys, numbered above the stored maximum; stored rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.functions import timeparts as tp
from brume.operators.readings import RAW_STEPS_SQL
from brume.schemas import DIM_DATE, DIM_HEURE, DIM_VILLE


def _with_rank_id(keys: DataFrame, key: str, id_col: str, offset: int = 0) -> DataFrame:
    """Number the rows 1..n (plus ``offset``) in key order.

    The window has no partition key, so it runs in one task: callers pass only
    dimension-sized inputs (distinct codes, dates or times of day).
    """
    w = Window.orderBy(F.col(key).asc())
    return keys.withColumn(id_col, (F.row_number().over(w) + F.lit(offset)).cast("long"))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def city_attributes(clean: DataFrame) -> DataFrame:
    """Per code, the location attributes of its earliest reading.

    Readings are first reduced to their distinct attributes, each with its
    earliest time. That sorts nothing and happens map-side, so a city with a
    large share of the readings is small before the shuffle.
    """
    attributes = ["ville", "pays", "latitude", "longitude"]
    distinct = clean.where(F.col("abbr").isNotNull()).groupBy("abbr", *attributes).agg(F.min("timestamp_utc").alias("first"))
    return distinct.groupBy("abbr").agg(F.min_by(F.struct(*attributes), "first").alias("a")).select("abbr", *[f"a.{c}" for c in attributes])


def date_rows(with_ids: DataFrame, legacy_day_names: bool = False) -> DataFrame:
    """Calendar parts of ``date_utc``; weekday 0 is Monday."""
    d = F.col("date_utc")
    return _conform(with_ids.select(
        "date_id", "date_utc",
        F.dayofmonth(d).alias("jour"),
        F.month(d).alias("mois"),
        F.quarter(d).alias("trimestre"),
        F.year(d).alias("annee"),
        tp.weekday_monday0(d).alias("jour_semaine"),
        tp.day_name(d, legacy=legacy_day_names).alias("nom_jour"),
        tp.month_name(d).alias("nom_mois"),
    ), DIM_DATE)


def time_rows(with_ids: DataFrame) -> DataFrame:
    """Hour, minute and UTC period of the day of ``heure_utc``."""
    hour = tp.hhmm_hour(F.col("heure_utc"))
    return _conform(with_ids.select(
        "heure_id", "heure_utc",
        hour.alias("heure"),
        tp.hhmm_minute(F.col("heure_utc")).alias("minute"),
        tp.period_of_day(hour).alias("periode_journee"),
    ), DIM_HEURE)


def observed_dates(clean: DataFrame) -> DataFrame:
    return clean.select("date_utc").where(F.col("date_utc").isNotNull()).distinct()


def observed_times(clean: DataFrame) -> DataFrame:
    return clean.select("heure_utc").where(F.col("heure_utc").isNotNull()).distinct()


def build_dim_city(clean: DataFrame) -> DataFrame:
    return _conform(_with_rank_id(city_attributes(clean), "abbr", "ville_id"), DIM_VILLE)


def build_dim_date(clean: DataFrame, legacy_day_names: bool = False) -> DataFrame:
    return date_rows(_with_rank_id(observed_dates(clean), "date_utc", "date_id"), legacy_day_names)


def build_dim_time(clean: DataFrame) -> DataFrame:
    return time_rows(_with_rank_id(observed_times(clean), "heure_utc", "heure_id"))


def max_id(stored: DataFrame, id_col: str) -> int:
    """The largest stored id, 0 for an empty table (one scalar to the driver)."""
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def _new_keys(keys: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    return keys.join(stored.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def extend_dim_city(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Cities of ``clean`` whose code is not stored, with ids above the stored maximum."""
    fresh = _new_keys(city_attributes(clean), stored, "abbr")
    return _conform(_with_rank_id(fresh, "abbr", "ville_id", max_id(stored, "ville_id")), DIM_VILLE)


def extend_dim_date(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Dates of ``clean`` not stored, with ids above the stored maximum and correct day names."""
    fresh = _new_keys(observed_dates(clean), stored, "date_utc")
    return date_rows(_with_rank_id(fresh, "date_utc", "date_id", max_id(stored, "date_id")))


def extend_dim_time(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Times of day of ``clean`` not stored, with ids above the stored maximum."""
    fresh = _new_keys(observed_times(clean), stored, "heure_utc")
    return time_rows(_with_rank_id(fresh, "heure_utc", "heure_id", max_id(stored, "heure_id")))


# Reference SQL (DuckDB dialect); ``clean`` is the step of RAW_STEPS_SQL.
_DAY_LIST = "[" + ", ".join(f"'{n}'" for n in tp.DAY_NAMES) + "]"
_MONTH_LIST = "[" + ", ".join(f"'{n}'" for n in tp.MONTH_NAMES) + "]"


def _date_parts_sql(id_expr: str) -> str:
    return f"""SELECT CAST({id_expr} AS BIGINT) AS date_id, date_utc,
       CAST(day(date_utc) AS SMALLINT) AS jour, CAST(month(date_utc) AS SMALLINT) AS mois,
       CAST(quarter(date_utc) AS SMALLINT) AS trimestre, CAST(year(date_utc) AS SMALLINT) AS annee,
       CAST(isodow(date_utc) - 1 AS SMALLINT) AS jour_semaine,
       {_DAY_LIST}[isodow(date_utc)] AS nom_jour, {_MONTH_LIST}[month(date_utc)] AS nom_mois"""


def _time_parts_sql(id_expr: str) -> str:
    return f"""SELECT CAST({id_expr} AS BIGINT) AS heure_id, heure_utc,
       CAST(substr(heure_utc, 1, 2) AS SMALLINT) AS heure,
       CAST(substr(heure_utc, 4, 2) AS SMALLINT) AS minute,
       CASE WHEN CAST(substr(heure_utc, 1, 2) AS INTEGER) < 6 THEN 'nuit'
            WHEN CAST(substr(heure_utc, 1, 2) AS INTEGER) < 12 THEN 'matin'
            WHEN CAST(substr(heure_utc, 1, 2) AS INTEGER) < 18 THEN 'apres-midi'
            ELSE 'soiree' END AS periode_journee"""


CITY_ROWS_SQL = """
first_rows AS (
    SELECT abbr, ville, pays, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY abbr ORDER BY timestamp_utc) AS rn
        FROM clean WHERE abbr IS NOT NULL) WHERE rn = 1
)"""

BUILD_DIM_CITY_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY abbr) AS BIGINT) AS ville_id, ville, abbr, pays, latitude, longitude
FROM first_rows"""

BUILD_DIM_DATE_SQL = f"""WITH {RAW_STEPS_SQL},
dates AS (SELECT DISTINCT date_utc FROM clean WHERE date_utc IS NOT NULL)
{_date_parts_sql("row_number() OVER (ORDER BY date_utc)")} FROM dates"""

BUILD_DIM_TIME_SQL = f"""WITH {RAW_STEPS_SQL},
times AS (SELECT DISTINCT heure_utc FROM clean WHERE heure_utc IS NOT NULL)
{_time_parts_sql("row_number() OVER (ORDER BY heure_utc)")} FROM times"""

NEW_DIMENSION_ROWS_SQL = f"""
new_cities AS (
    SELECT CAST((SELECT coalesce(max(ville_id), 0) FROM dim_ville)
                + row_number() OVER (ORDER BY abbr) AS BIGINT) AS ville_id,
           ville, abbr, pays, latitude, longitude
    FROM first_rows WHERE abbr NOT IN (SELECT abbr FROM dim_ville)
),
new_date_keys AS (
    SELECT DISTINCT date_utc FROM clean
    WHERE date_utc IS NOT NULL AND date_utc NOT IN (SELECT date_utc FROM dim_date)
),
new_dates AS (
    {_date_parts_sql("(SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY date_utc)")}
    FROM new_date_keys
),
new_time_keys AS (
    SELECT DISTINCT heure_utc FROM clean
    WHERE heure_utc IS NOT NULL AND heure_utc NOT IN (SELECT heure_utc FROM dim_heure)
),
new_times AS (
    {_time_parts_sql("(SELECT coalesce(max(heure_id), 0) FROM dim_heure) + row_number() OVER (ORDER BY heure_utc)")}
    FROM new_time_keys
)"""

EXTEND_DIM_VILLE_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}, {NEW_DIMENSION_ROWS_SQL}
SELECT * FROM new_cities"""

EXTEND_DIM_DATE_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}, {NEW_DIMENSION_ROWS_SQL}
SELECT * FROM new_dates"""

EXTEND_DIM_TIME_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}, {NEW_DIMENSION_ROWS_SQL}
SELECT * FROM new_times"""
