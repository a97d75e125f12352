"""Fixed schemas: the raw envelope, the clean table and the star schema.

Column names stay in French because they are the column names of the stored
warehouse (ville = city, abbr = city code, pays = country,
heure = time of day, fait = fact).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant concentrations, in µg/m³, in their fixed column order.
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

CORRUPT = "_corrupt_record"

COMPONENTS = T.StructType([T.StructField(p, T.DoubleType()) for p in POLLUTANTS])

# Whole numbers as decimals: an integer type would read 3.0 as null.
ENTRY = T.StructType([
    T.StructField("main", T.StructType([T.StructField("aqi", T.DecimalType(9, 0))])),
    T.StructField("components", COMPONENTS),
    T.StructField("dt", T.DecimalType(18, 0)),
])

META_FIELDS = ["ville", "abbr", "pays", "lat", "lon", "type", "collecte_le",
               "heure_debut", "heure_fin", "plage_debut", "plage_fin"]

META = T.StructType([
    T.StructField(name, T.DoubleType() if name in ("lat", "lon") else T.StringType())
    for name in META_FIELDS
])

# One raw response as landed: coordinates, the list of readings and the
# provenance block added by the collector. Every field is nullable.
ENVELOPE = T.StructType([
    T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()),
                                         T.StructField("lat", T.DoubleType())])),
    T.StructField("list", T.ArrayType(ENTRY)),
    T.StructField("_meta", META),
    T.StructField(CORRUPT, T.StringType()),
])

# Landings: one row per written raw file.
LANDINGS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CLEAN_COLUMNS = ["ville", "abbr", "pays", "latitude", "longitude", "timestamp_utc",
                 "date_utc", "heure_utc", "aqi", *POLLUTANTS]

CLEAN = T.StructType([
    T.StructField("ville", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("date_utc", T.DateType()),
    T.StructField("heure_utc", T.StringType()),
    T.StructField("aqi", T.ShortType()),
    *[T.StructField(p, T.DoubleType()) for p in POLLUTANTS],
])

DIM_VILLE = T.StructType([
    T.StructField("ville_id", T.LongType()),
    T.StructField("ville", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date_utc", T.DateType()),
    T.StructField("jour", T.ShortType()),
    T.StructField("mois", T.ShortType()),
    T.StructField("trimestre", T.ShortType()),
    T.StructField("annee", T.ShortType()),
    T.StructField("jour_semaine", T.ShortType()),
    T.StructField("nom_jour", T.StringType()),
    T.StructField("nom_mois", T.StringType()),
])

DIM_HEURE = T.StructType([
    T.StructField("heure_id", T.LongType()),
    T.StructField("heure_utc", T.StringType()),
    T.StructField("heure", T.ShortType()),
    T.StructField("minute", T.ShortType()),
    T.StructField("periode_journee", T.StringType()),
])

FAIT = T.StructType([
    T.StructField("fait_id", T.LongType()),
    T.StructField("ville_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("heure_id", T.LongType()),
    T.StructField("aqi", T.ShortType()),
    *[T.StructField(p, T.DoubleType()) for p in POLLUTANTS],
])

WAREHOUSE_TABLES = {
    "dim_ville": DIM_VILLE,
    "dim_date": DIM_DATE,
    "dim_heure": DIM_HEURE,
    "fait_qualite_air": FAIT,
}

# Natural key of each dimension and the id that replaces it in the fact.
DIMENSION_KEYS = {
    "dim_ville": ("abbr", "ville_id"),
    "dim_date": ("date_utc", "date_id"),
    "dim_heure": ("heure_utc", "heure_id"),
}

# The request log written by the collector, one row per attempt.
FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("attempt", T.ShortType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

SITES = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL column list, for readers that take text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
