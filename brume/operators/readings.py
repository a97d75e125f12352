"""From parsed landings to clean readings.

Cleaning keeps, for every city code and reading time, the reading delivered
last: the one from the greatest file path, then the greatest position in that
file's list. The whole row wins, nulls included. Location attributes come from
the collector's ``_meta`` block, never from the API's ``coord``.

Files that cannot be used and entries without a time are not dropped
silently: :func:`classify_entries` gives each a reason, and the build job
writes them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.functions import timeparts as tp
from brume.schemas import CLEAN, CLEAN_COLUMNS, POLLUTANTS
from brume.sources.landings import keep_current

UNPARSABLE = "unparsable"
NO_LIST = "no_list"
NO_CODE = "no_code"
NO_DT = "no_dt"

PROVENANCE = ["src_path", "src_pos"]
READING_COLUMNS = [*PROVENANCE, *CLEAN_COLUMNS]
VALUE_COLUMNS = ["aqi", *POLLUTANTS]


def scan_raw(parsed: DataFrame) -> DataFrame:
    """Each current file with its parse outcome, entry count and declared location.

    Takes parsed landings (current or not): the few columns are computed
    before the shuffle that picks each path's current landing, so the entries
    themselves never cross the network.
    """
    summary = parsed.select(
        "path", "file_id", "landed_at", "parsed",
        F.when(F.col("entries").isNotNull(), F.size("entries")).cast("int").alias("n_entries"),
        F.col("meta.abbr").alias("abbr"),
        F.col("meta.type").alias("type"),
    )
    return keep_current(summary)


def _file_reason() -> Column:
    return (F.when(~F.col("parsed"), F.lit(UNPARSABLE))
            .when(F.col("entries").isNull() | (F.size("entries") == 0), F.lit(NO_LIST))
            .when(F.col("meta").isNull() | F.col("meta.abbr").isNull(), F.lit(NO_CODE)))


def _reading(entry: str, meta: str) -> list[Column]:
    ts = tp.from_epoch(F.col(f"{entry}.dt").cast("long"))
    return [
        F.col(f"{meta}.ville").alias("ville"),
        F.col(f"{meta}.abbr").alias("abbr"),
        F.col(f"{meta}.pays").alias("pays"),
        F.col(f"{meta}.lat").alias("latitude"),
        F.col(f"{meta}.lon").alias("longitude"),
        ts.alias("timestamp_utc"),
        tp.utc_date(ts).alias("date_utc"),
        tp.utc_hhmm(ts).alias("heure_utc"),
        F.col(f"{entry}.main.aqi").cast("smallint").alias("aqi"),
        *[F.col(f"{entry}.components.{p}").alias(p) for p in POLLUTANTS],
    ]


def classify_entries(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every current file and entry with its outcome, in one pass.

    Unusable files give one row with a null ``src_pos`` and a reason; usable
    files give one row per list entry, with reason ``no_dt`` when the entry has
    no time and a null reason otherwise. Reading columns are filled for usable
    entries. Columns of ``current`` named in ``keep`` follow.
    """
    files = current.select("path", *keep, "entries", "meta", _file_reason().alias("file_reason"))
    usable = F.col("file_reason").isNull()
    each = files.select("path", *keep, "file_reason", F.when(usable, F.col("meta")).alias("meta"),
                        F.posexplode_outer(F.when(usable, F.col("entries"))).alias("pos", "e"))
    return each.select(
        F.col("path").alias("src_path"),
        F.col("pos").cast("int").alias("src_pos"),
        F.coalesce(F.col("file_reason"), F.when(F.col("e.dt").isNull(), F.lit(NO_DT))).alias("reason"),
        *_reading("e", "meta"),
        *keep,
    )


def rejections(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``path``, ``pos`` (null for a whole file) and ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("src_path").alias("path"), F.col("src_pos").alias("pos"), "reason")


def readings(classified: DataFrame) -> DataFrame:
    """Usable entries as typed readings with their source path and position."""
    return classified.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def dedup_last_wins(rows: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """One row per (``abbr``, ``timestamp_utc``): the greatest path, then position.

    Partitioning by the full key spreads a hot city over many tasks; Spark
    plans the rank filter as a window group limit.
    """
    w = Window.partitionBy("abbr", "timestamp_utc").orderBy(
        F.col("src_path").desc(), F.col("src_pos").desc())
    ranked = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    cols = [*PROVENANCE, *CLEAN_COLUMNS] if keep_provenance else CLEAN_COLUMNS
    return ranked.select(*cols)


def clean_from_landings(current: DataFrame) -> DataFrame:
    """The clean table straight from parsed current landings."""
    return dedup_last_wins(readings(classify_entries(current)))


def revision_audit(reading_rows: DataFrame) -> DataFrame:
    """Readings delivered more than once with differing values.

    Versions are distinct tuples of AQI and the eight pollutants, null equal
    to null. Keys delivered once or always identically are absent.
    """
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    per_version = (reading_rows.groupBy("abbr", "timestamp_utc", values.alias("v"))
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("abbr", "timestamp_utc")
            .agg(F.sum("n").cast("long").alias("n_entries"),
                 F.count(F.lit(1)).cast("long").alias("n_versions"))
            .where(F.col("n_versions") >= 2))


def minute_duplicates(clean: DataFrame) -> DataFrame:
    """Clean readings dropped by the warehouse in favour of an earlier one in the same minute."""
    valid = clean.where(F.col("aqi").isNotNull())
    w = Window.partitionBy("abbr", "date_utc", "heure_utc")
    return (valid.select("abbr", "date_utc", "heure_utc", "timestamp_utc")
            .withColumn("kept_timestamp", F.min("timestamp_utc").over(w))
            .where(F.col("timestamp_utc") != F.col("kept_timestamp"))
            .select("abbr", "timestamp_utc", "kept_timestamp"))


def approx_readings_per_city(reading_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct reading times per city code (HyperLogLog++).

    The sketches are merged map-side, so a city holding a large share of the
    readings does not concentrate work on one task.
    """
    return (reading_rows.where(F.col("abbr").isNotNull())
            .groupBy("abbr")
            .agg(F.approx_count_distinct("timestamp_utc", rsd).cast("long").alias("n_times")))


# Reference SQL (DuckDB dialect) over the landings table ``raw_files``: the
# current landing per path, the parse outcome, the usable entries and the clean
# rows. The queries below select from these named steps.
_ENVELOPE_SHAPE = (
    '{"list": [{"main": {"aqi": "INTEGER"}, "components": {'
    + ", ".join(f'"{p}": "DOUBLE"' for p in POLLUTANTS)
    + '}, "dt": "BIGINT"}], "_meta": {"ville": "VARCHAR", "abbr": "VARCHAR", "pays": "VARCHAR",'
    ' "lat": "DOUBLE", "lon": "DOUBLE", "type": "VARCHAR"}}'
)

RAW_STEPS_SQL = f"""
current_files AS (
    SELECT file_id, path, landed_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM raw_files) WHERE rn = 1
),
parsed_files AS (
    SELECT file_id, path, landed_at,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body::JSON) = 'OBJECT'
                ELSE false END AS parsed,
           body
    FROM current_files
),
docs AS (
    SELECT file_id, path, landed_at, parsed,
           CASE WHEN parsed THEN json_transform(body, '{_ENVELOPE_SHAPE}') END AS doc
    FROM parsed_files
),
files AS (
    SELECT file_id, path, landed_at, parsed, doc.list AS entries, doc._meta AS meta,
           CASE WHEN NOT parsed THEN 'unparsable'
                WHEN doc.list IS NULL OR len(doc.list) = 0 THEN 'no_list'
                WHEN doc._meta IS NULL OR doc._meta.abbr IS NULL THEN 'no_code' END AS file_reason
    FROM docs
),
positions AS (
    SELECT path, meta, entries, unnest(range(len(entries))) AS pos
    FROM files WHERE file_reason IS NULL
),
entry_rows AS (
    SELECT path AS src_path, CAST(pos AS INTEGER) AS src_pos, meta, entries[pos + 1] AS e
    FROM positions
),
readings AS (
    SELECT src_path, src_pos,
           meta.ville AS ville, meta.abbr AS abbr, meta.pays AS pays,
           meta.lat AS latitude, meta.lon AS longitude,
           make_timestamp(e.dt * 1000000) AS timestamp_utc,
           CAST(make_timestamp(e.dt * 1000000) AS DATE) AS date_utc,
           strftime(make_timestamp(e.dt * 1000000), '%H:%M') AS heure_utc,
           CAST(e.main.aqi AS SMALLINT) AS aqi,
           {", ".join(f"e.components.{p} AS {p}" for p in POLLUTANTS)}
    FROM entry_rows WHERE e.dt IS NOT NULL
),
clean AS (
    SELECT {", ".join(CLEAN_COLUMNS)} FROM (
        SELECT *, row_number() OVER (PARTITION BY abbr, timestamp_utc
                                     ORDER BY src_path DESC, src_pos DESC) AS rn
        FROM readings) WHERE rn = 1
)"""

SCAN_RAW_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT path, file_id, CAST(landed_at AS TIMESTAMP) AS landed_at, parsed,
       CAST(CASE WHEN entries IS NOT NULL THEN len(entries) END AS INTEGER) AS n_entries,
       meta.abbr AS abbr, meta.type AS type
FROM files"""

REJECT_UNUSABLE_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT path, CAST(NULL AS INTEGER) AS pos, file_reason AS reason FROM files WHERE file_reason IS NOT NULL
UNION ALL
SELECT src_path AS path, src_pos AS pos, 'no_dt' AS reason FROM entry_rows WHERE e.dt IS NULL"""

FLATTEN_READINGS_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT * FROM readings"""

BUILD_CLEAN_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT * FROM clean"""

REVISION_AUDIT_SQL = f"""WITH {RAW_STEPS_SQL},
versions AS (
    SELECT abbr, timestamp_utc, {", ".join(VALUE_COLUMNS)}, count(*) AS n
    FROM readings GROUP BY ALL
)
SELECT abbr, timestamp_utc, CAST(sum(n) AS BIGINT) AS n_entries, CAST(count(*) AS BIGINT) AS n_versions
FROM versions GROUP BY abbr, timestamp_utc HAVING count(*) >= 2"""

MINUTE_DUPLICATES_SQL = f"""WITH {RAW_STEPS_SQL},
valid AS (
    SELECT abbr, timestamp_utc,
           min(timestamp_utc) OVER (PARTITION BY abbr, date_utc, heure_utc) AS kept_timestamp
    FROM clean WHERE aqi IS NOT NULL
)
SELECT abbr, timestamp_utc, kept_timestamp FROM valid WHERE timestamp_utc <> kept_timestamp"""
