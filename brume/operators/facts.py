"""Facts: key resolution, idempotent and strict appends, the wide view, constraints.

A fact is one reading per city and minute (``ville_id``, ``date_id``,
``heure_id``). Within a batch the earliest second of a minute wins; a stored
fact is never revised, so later versions of a reading never reach it.

A stored dimension may hold a city code, date or time of day under several ids,
as after a merge of warehouses. So minutes are compared by what the ids stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.dimensions import CITY_ROWS_SQL, NEW_DIMENSION_ROWS_SQL
from brume.operators.readings import RAW_STEPS_SQL
from brume.schemas import FAIT, POLLUTANTS

FACT_KEYS = ["ville_id", "date_id", "heure_id"]
MINUTE = ["abbr", "date_utc", "heure_utc"]
MEASURES = ["aqi", *POLLUTANTS]


def valid_rows(clean: DataFrame) -> DataFrame:
    """Clean rows that can be loaded: the AQI is required."""
    return clean.where(F.col("aqi").isNotNull())


def invalid_rows(clean: DataFrame) -> DataFrame:
    """Clean rows the load quarantines, with the reason."""
    return clean.where(F.col("aqi").isNull()).withColumn("reason", F.lit("null_aqi"))


def _require(id_col: str, what: str) -> Column:
    return F.when(F.col(id_col).isNull(),
                  F.raise_error(F.lit(f"no {what} id for a clean row"))).otherwise(F.col(id_col))


def _one_id(dimension: DataFrame, key: str, id_col: str) -> DataFrame:
    """The smallest id of each natural key, so that no row is joined to two."""
    return dimension.groupBy(key).agg(F.min(id_col).alias(id_col))


def resolve_fact_keys(rows: DataFrame, dim_ville: DataFrame, dim_date: DataFrame,
                      dim_heure: DataFrame) -> DataFrame:
    """Add ``ville_id``, ``date_id`` and ``heure_id`` by natural key.

    A row whose key has no id raises an error when the result is computed, so
    a write of the result fails as a whole and commits nothing.
    """
    joined = (rows
              .join(_one_id(dim_ville, "abbr", "ville_id"), "abbr", "left")
              .join(_one_id(dim_date, "date_utc", "date_id"), "date_utc", "left")
              .join(_one_id(dim_heure, "heure_utc", "heure_id"), "heure_utc", "left"))
    return joined.select(
        *rows.columns,
        _require("ville_id", "city").alias("ville_id"),
        _require("date_id", "date").alias("date_id"),
        _require("heure_id", "time of day").alias("heure_id"),
    )


def first_per_minute(resolved: DataFrame) -> DataFrame:
    """The earliest reading of each city minute."""
    w = Window.partitionBy(*MINUTE).orderBy(F.col("timestamp_utc").asc())
    return (resolved.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def new_facts(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """First readings of the minutes that aren't in ``stored``, as :func:`facts_by_minute` gives them."""
    return first_per_minute(resolved).join(stored.select(*MINUTE), MINUTE, "left_anti")


def largest_id(facts: DataFrame) -> int:
    """The largest stored fact id, 0 without facts."""
    return facts.agg(F.max("fait_id")).first()[0] or 0


def with_fact_ids(rows: DataFrame, after: int = 0) -> DataFrame:
    """Give new facts ids above ``after``, the largest that is stored, whatever their keys are.

    Every task counts in a range of its own, so the ids have gaps but no task
    sees all rows. The highest bit tells them from ids counted up from 1.
    """
    return rows.withColumn("fait_id", F.monotonically_increasing_id() + F.lit(max(after + 1, 1 << 62)).cast("long"))


def as_fact_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in FAIT.fields])


def strict_conflicts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Minutes of a batch that are in ``stored`` already or held by two or more batch rows."""
    per_key = rows.groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("batch_rows"))
    held = stored.select(*MINUTE).distinct().withColumn("in_store", F.lit(True))
    flagged = per_key.join(held, MINUTE, "left").select(
        *MINUTE, F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
        F.col("batch_rows").cast("long").alias("batch_rows"))
    return flagged.where(F.col("in_store") | (F.col("batch_rows") >= 2))


def full_view(facts: DataFrame, dim_ville: DataFrame, dim_date: DataFrame,
              dim_heure: DataFrame) -> DataFrame:
    """Every fact with its city, date and time-of-day attributes (the wide view)."""
    joined = (facts
              .join(dim_ville.select("ville_id", "ville", "abbr", "pays", "latitude", "longitude"),
                    "ville_id")
              .join(dim_date.select("date_id", "date_utc", "jour", "mois", "trimestre", "annee",
                                  "nom_jour", "nom_mois"), "date_id")
              .join(dim_heure.select("heure_id", "heure_utc", "heure", "periode_journee"), "heure_id"))
    return joined.select(
        "fait_id", "ville", "abbr", "pays", "latitude", "longitude",
        "date_utc", "jour", "mois", "trimestre", "annee", "nom_jour", "nom_mois",
        "heure_utc", "heure", "periode_journee", *MEASURES)


def facts_by_minute(facts: DataFrame, dim_ville: DataFrame, dim_date: DataFrame,
                    dim_heure: DataFrame, more: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Stored facts through their dimensions: natural minute key and measures, then the columns in ``more``.

    With ``how="left"``, facts whose ids no dimension knows stay, with nulls in their key.
    """
    joined = (facts
              .join(dim_ville.select("ville_id", "abbr"), "ville_id", how)
              .join(dim_date.select("date_id", "date_utc"), "date_id", how)
              .join(dim_heure.select("heure_id", "heure_utc"), "heure_id", how))
    return joined.select(*MINUTE, *MEASURES, *more)


# Schema rules of the warehouse: NOT NULL columns, text lengths, unique keys, foreign keys.
NOT_NULL = {
    "dim_ville": ["ville_id", "ville", "abbr", "pays", "latitude", "longitude"],
    "dim_date": ["date_id", "date_utc", "jour", "mois", "trimestre", "annee", "jour_semaine",
                 "nom_jour", "nom_mois"],
    "dim_heure": ["heure_id", "heure_utc", "heure", "minute", "periode_journee"],
    "fait_qualite_air": ["fait_id", "ville_id", "date_id", "heure_id", "aqi"],
}
MAX_LEN = {
    "dim_ville": [("ville", 100), ("abbr", 5), ("pays", 5)],
    "dim_date": [("nom_jour", 10), ("nom_mois", 10)],
    "dim_heure": [("periode_journee", 20)],
}
UNIQUE = {
    "dim_ville": [["ville_id"], ["abbr"]],
    "dim_date": [["date_id"], ["date_utc"]],
    "dim_heure": [["heure_id"], ["heure_utc"]],
    "fait_qualite_air": [["fait_id"], ["ville_id", "date_id", "heure_id"]],
}
FOREIGN = [("ville_id", "dim_ville"), ("date_id", "dim_date"), ("heure_id", "dim_heure")]


def _findings(table: DataFrame, name: str) -> DataFrame:
    """What each row of a table says about the rules, from one scan.

    ``rule``, ``key``, ``n_rows`` and ``known``. A row that breaks a rule by
    itself says so. For rules on several rows it gives its key: those of unique
    columns, a fact's foreign keys, and a dimension's ids, which are ``known``.
    """
    finding = lambda rule, key, n=1, known=False: F.struct(
        F.lit(rule).alias("rule"), key.cast("string").alias("key"), F.lit(n).cast("long").alias("n_rows"), F.lit(known).alias("known"))
    nothing = F.lit(None)
    found = [F.when(F.col(c).isNull(), finding(f"{name}.{c}.not_null", nothing)) for c in NOT_NULL[name]]
    found += [F.when(F.char_length(F.col(c)) > n, finding(f"{name}.{c}.max_len", nothing)) for c, n in MAX_LEN.get(name, [])]
    for columns in UNIQUE[name]:
        key = F.concat(*[x for c in columns for x in (F.col(c).cast("string"), F.lit("/"))])
        found.append(F.when(key.isNotNull(), finding(f"{name}.{'+'.join(columns)}.unique", key)))
    for column, dimension in FOREIGN:
        if name in (dimension, "fait_qualite_air"):
            own = name == dimension
            found.append(F.when(F.col(column).isNotNull(), finding(f"fait_qualite_air.{column}.fk", F.col(column), int(not own), own)))
    return table.select(F.explode(F.filter(F.array(*found), lambda f: f.isNotNull())).alias("f")).select("f.*")


def rule_names() -> list[str]:
    return [*[f"{t}.{c}.not_null" for t, columns in NOT_NULL.items() for c in columns],
            *[f"{t}.{c}.max_len" for t, columns in MAX_LEN.items() for c, _ in columns],
            *[f"{t}.{'+'.join(c)}.unique" for t, keys in UNIQUE.items() for c in keys],
            *[f"fait_qualite_air.{c}.fk" for c, _ in FOREIGN]]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per schema rule, named ``table.column.kind`` (0 when none). Each table is read once."""
    found = None
    for name, table in tables.items():
        part = _findings(table, name)
        found = part if found is None else found.unionByName(part)
    each = found.groupBy("rule", "key").agg(F.sum("n_rows").alias("n_rows"), F.max("known").alias("known"))
    broken = (F.when(F.col("rule").endswith(".unique"), F.when(F.col("n_rows") > 1, F.col("n_rows")))
              .when(F.col("rule").endswith(".fk"), F.when(~F.col("known"), F.col("n_rows"))).otherwise(F.col("n_rows")))
    counts = each.groupBy("rule").agg(F.sum(broken).alias("n"))
    rules = found.sparkSession.createDataFrame([(r,) for r in rule_names()], "rule string")
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).cast("long").alias("violations"))


# Reference SQL (DuckDB dialect). ``stored_minutes`` are the stored facts
# through their dimensions; ``batch`` is the valid clean rows, first of each minute.
_MEASURE_LIST = ", ".join(MEASURES)

FACT_STEPS_SQL = f"""
stored_minutes AS (
    SELECT v.abbr, d.date_utc, h.heure_utc, {", ".join("f." + m for m in MEASURES)}
    FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
    JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id)
),
batch AS (
    SELECT abbr, date_utc, heure_utc, {_MEASURE_LIST} FROM (
        SELECT *, row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY timestamp_utc) AS rn
        FROM clean WHERE aqi IS NOT NULL) WHERE rn = 1
),
appended AS (
    SELECT b.* FROM batch b
    WHERE NOT EXISTS (SELECT 1 FROM stored_minutes s
                      WHERE s.abbr = b.abbr AND s.date_utc = b.date_utc AND s.heure_utc = b.heure_utc)
)"""

RESOLVE_FACT_KEYS_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}, {NEW_DIMENSION_ROWS_SQL},
all_cities AS (SELECT abbr, min(ville_id) AS ville_id FROM (SELECT abbr, ville_id FROM dim_ville UNION ALL SELECT abbr, ville_id FROM new_cities) GROUP BY abbr),
all_dates AS (SELECT date_utc, min(date_id) AS date_id FROM (SELECT date_utc, date_id FROM dim_date UNION ALL SELECT date_utc, date_id FROM new_dates) GROUP BY date_utc),
all_times AS (SELECT heure_utc, min(heure_id) AS heure_id FROM (SELECT heure_utc, heure_id FROM dim_heure UNION ALL SELECT heure_utc, heure_id FROM new_times) GROUP BY heure_utc)
SELECT c.abbr, c.timestamp_utc, v.ville_id, d.date_id, h.heure_id
FROM clean c JOIN all_cities v USING (abbr) JOIN all_dates d USING (date_utc)
JOIN all_times h USING (heure_utc)
WHERE c.aqi IS NOT NULL"""

APPEND_NEW_FACTS_SQL = f"""WITH {RAW_STEPS_SQL}, {FACT_STEPS_SQL}
SELECT * FROM appended"""

LOAD_WAREHOUSE_SQL = f"""WITH {RAW_STEPS_SQL}, {FACT_STEPS_SQL}
SELECT * FROM stored_minutes UNION ALL SELECT * FROM appended"""

REBUILD_WAREHOUSE_SQL = f"""WITH {RAW_STEPS_SQL}, {FACT_STEPS_SQL}
SELECT * FROM batch"""

APPEND_STRICT_SQL = f"""WITH {RAW_STEPS_SQL}, {FACT_STEPS_SQL},
keys AS (
    SELECT abbr, date_utc, heure_utc, CAST(count(*) AS BIGINT) AS batch_rows
    FROM clean WHERE aqi IS NOT NULL GROUP BY abbr, date_utc, heure_utc
),
flagged AS (
    SELECT k.*, EXISTS (SELECT 1 FROM stored_minutes s WHERE s.abbr = k.abbr AND s.date_utc = k.date_utc
                        AND s.heure_utc = k.heure_utc) AS in_store
    FROM keys k
)
SELECT abbr, date_utc, heure_utc, in_store, batch_rows FROM flagged WHERE in_store OR batch_rows >= 2"""

WORST_DAYS_FROM_RAW_SQL = f"""WITH {RAW_STEPS_SQL}, {CITY_ROWS_SQL}, {FACT_STEPS_SQL},
daily AS (
    SELECT n.ville, b.date_utc, CAST(sum(b.aqi) AS BIGINT) AS s, count(*) AS n
    FROM batch b JOIN first_rows n USING (abbr) GROUP BY n.ville, b.date_utc
)
SELECT ville, date_utc, CAST((20 * s + n) // (2 * n) AS DOUBLE) / 10 AS aqi_moyen
FROM daily WHERE s >= 3 * n ORDER BY aqi_moyen DESC, ville, date_utc LIMIT 10"""

FULL_VIEW_SQL = f"""
SELECT f.fait_id, v.ville, v.abbr, v.pays, v.latitude, v.longitude,
       d.date_utc, d.jour, d.mois, d.trimestre, d.annee, d.nom_jour, d.nom_mois,
       h.heure_utc, h.heure, h.periode_journee, {", ".join("f." + m for m in MEASURES)}
FROM fait_qualite_air f JOIN dim_ville v USING (ville_id)
JOIN dim_date d USING (date_id) JOIN dim_heure h USING (heure_id)"""


def _check_sql() -> str:
    parts = []
    for name, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{name}.{c}.not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS v FROM {name}")
    for name, cols in MAX_LEN.items():
        for c, n in cols:
            parts.append(f"SELECT '{name}.{c}.max_len', count(*) FILTER (WHERE length({c}) > {n}) FROM {name}")
    for name, keys in UNIQUE.items():
        for cols in keys:
            k = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{name}.{'+'.join(cols)}.unique', coalesce(sum(n), 0) FROM "
                         f"(SELECT count(*) AS n FROM {name} WHERE {nn} GROUP BY {k} HAVING count(*) > 1)")
    for col, dim in FOREIGN:
        parts.append(f"SELECT 'fait_qualite_air.{col}.fk', count(*) FROM fait_qualite_air "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)")
    return ("SELECT rule, CAST(v AS BIGINT) AS violations FROM (\n"
            + "\nUNION ALL ".join(parts) + "\n)")


CHECK_CONSTRAINTS_SQL = _check_sql()
