"""CSV export of clean readings, and typed readback.

A clean CSV has a header and the 17 clean columns in fixed order; a null is an
empty field and an empty string is a quoted empty field. Surrounding spaces are
kept: they are part of the delivered names. Timestamps are ISO
text ending in ``Z``. An export is a folder of part files in global
``(abbr, timestamp_utc)`` order (part names sort in that order), so no single
task has to write the whole table; ``single_file=True`` asks for one part.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.functions.timeparts import ISO_Z
from brume.operators.readings import RAW_STEPS_SQL
from brume.schemas import CLEAN, CLEAN_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": ISO_Z,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_clean_csv(clean: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the clean rows sorted by code then time, replacing ``path``."""
    ordered = clean.select(*CLEAN_COLUMNS).orderBy("abbr", "timestamp_utc")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_clean_csv_text(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The CSV's columns as text, selected by header name (plus any partition columns).

    Names can hold line breaks. The null value is one that no text holds, so a quoted empty field stays empty text.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(inferSchema="false", multiLine="true", nullValue="\0")
    try:
        raw = reader.csv(path)
    except AnalysisException as error:
        # An export without rows has no file, and so no header.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in (*extra, *CLEAN_COLUMNS)))
    return raw.select(*extra, *CLEAN_COLUMNS)


def _cast(field: T.StructField) -> Column:
    c = F.col(field.name)
    if field.name == "timestamp_utc":
        return F.try_to_timestamp(c, F.lit(ISO_Z))
    if field.name == "date_utc":
        return F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date")
    if isinstance(field.dataType, T.StringType):
        return c
    return F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})")


def typed_clean(text: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows and the failed casts.

    An empty field is null. A failed cast is a non-empty text whose typed
    value is null; it is reported as (abbr, timestamp text, column, text)
    rather than dropped silently.
    """
    typed = text.select(*extra, *[_cast(f).alias(f.name) for f in CLEAN.fields])
    checks = []
    for f in CLEAN.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.col(f.name)
        failed = raw.isNotNull() & (raw != "") & _cast(f).isNull()
        checks.append(F.when(failed, F.struct(F.lit(f.name).alias("column"), raw.alias("text"))))
    errors = (text.select(F.col("abbr"), F.col("timestamp_utc").alias("timestamp_text"),
                          F.explode(F.filter(F.array(*checks), lambda e: e.isNotNull())).alias("e"))
              .select("abbr", "timestamp_text", "e.column", "e.text"))
    return typed, errors


def export_by_city(clean: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """One CSV folder per configured location, matched on the exact location name.

    The folder is ``{out_dir}/file_name={lower(ville)}_qa.csv``. Rows of other
    names go nowhere. Existing folders of locations without rows are left as
    they are (dynamic partition overwrite). Range partitioning on
    (file name, code, time) spreads a large city over several ordered parts.
    Returns the manifest: file name and rows written.
    """
    names = sites.select("ville").distinct()
    rows = (clean.join(names, "ville", "left_semi")
            .withColumn("file_name", F.concat(F.lower(F.col("ville")), F.lit("_qa.csv"))))
    ordered = (rows.select("file_name", *CLEAN_COLUMNS)
               .repartitionByRange("file_name", "abbr", "timestamp_utc")
               .sortWithinPartitions("file_name", "abbr", "timestamp_utc"))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy("file_name").csv(out_dir))
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


# Reference SQL (DuckDB dialect); ``clean`` is the step of RAW_STEPS_SQL.
CLEAN_CSV_ROUNDTRIP_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT * FROM clean"""

EXPORT_BY_CITY_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT lower(ville) || '_qa.csv' AS file_name, * FROM clean
WHERE ville IN (SELECT ville FROM aq_sites)"""
