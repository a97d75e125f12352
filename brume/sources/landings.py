"""Raw landings: one row per written response file.

A landing has a ``path`` of the form ``raw/{abbr}/{file name}``, the file's
UTF-8 ``body``, ``landed_at`` and a ``file_id``. The same path can be landed
more than once; the latest landing replaces the earlier ones.

Landings come either from a table with those four columns or from a folder of
JSON files (:func:`read_raw_folder`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brume.schemas import CORRUPT, ENVELOPE

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def read_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landings from files under ``{root}/{abbr}/*.json``.

    The path is reported relative to the root's parent as ``raw/{abbr}/{name}``,
    the modification time is the landing time, and the file id is a hash of
    path and time, so a rewritten file is a new landing.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "true")
             .load(root))
    parts = F.split(F.col("path"), "/")
    rel = F.concat_ws("/", F.lit("raw"), F.element_at(parts, -2), F.element_at(parts, -1))
    return files.select(
        F.xxhash64(rel, F.col("modificationTime")).alias("file_id"),
        rel.alias("path"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
        F.col("modificationTime").alias("landed_at"),
    )


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value with nothing behind it; never null.

    A parser stops at the end of a value and ignores the rest. So the text is
    put in a list with its own hash behind it, which is the second of two items
    only if the text itself closes all that it opens, and no more.
    """
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))
    return F.coalesce((F.json_array_length(marked) == 2) & (F.get_json_object(marked, "$[1]") == mark), F.lit(False))


def parse_landings(landings: DataFrame) -> DataFrame:
    """Parse each body with the fixed envelope schema.

    ``parsed`` is true when the body is one complete JSON object. A value of
    the wrong type inside a complete object leaves that field null but the file
    still counts as parsed. ``entries`` and ``meta`` are null when not parsed.
    """
    env = F.from_json(F.col("body"), ENVELOPE, _JSON_OPTIONS)
    with_env = landings.select("file_id", "path", "landed_at", "body", env.alias("env"))
    parsed = (F.col("env").isNotNull() & is_one_value(F.col("body"))
              & (F.col(f"env.{CORRUPT}").isNull() | F.json_object_keys(F.col("body")).isNotNull()))
    return with_env.select(
        "file_id", "path", "landed_at",
        parsed.alias("parsed"),
        F.when(parsed, F.col("env.list")).alias("entries"),
        F.when(parsed, F.col("env._meta")).alias("meta"),
    )


def keep_current(landings: DataFrame) -> DataFrame:
    """Each path's current landing: the latest ``landed_at``, then the larger ``file_id``."""
    w = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return landings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_parsed(landings: DataFrame) -> DataFrame:
    """Parsed current landings.

    Bodies are parsed before the shuffle by path, so the exchange carries the
    typed readings rather than the JSON text.
    """
    return keep_current(parse_landings(landings))
