"""Pack many small raw files into one archive per location and month.

An archive holds the current file of each path, text unchanged, so history can be
cleaned again without opening a file per call. A digest of what each archive
should hold is stored with it. Only archives whose digest differs are written,
so a new landing changes its own archive alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.schemas import LANDINGS
from brume.sinks.folders import FolderStore

SUMMARY = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("month", T.StringType()), T.StructField("n_files", T.LongType()),
    T.StructField("n_older", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("digest", T.DecimalType(38, 0)),
])
ARCHIVE = ("folder", "month")


def _with_archive(landings: DataFrame) -> DataFrame:
    """The folder between the path's slashes, and the month of the first date in the file's name."""
    name = F.element_at(F.split("path", "/"), -1)
    return landings.withColumns({"folder": F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit("")),
                                 "month": F.coalesce(F.regexp_extract(name, r"(?<!\d)(\d{6})\d{2}(?!\d)", 1), F.lit(""))})


def _key() -> Column:
    """An archive's key. In hexadecimal digits, any folder name is a plain one."""
    return F.concat_ws("-", F.hex(F.encode("folder", "UTF-8")), "month").alias("key")


class RawArchive(FolderStore):
    """``files`` are landings, split by archive; ``archives`` has a row for each and isn't split."""

    schemas = {"files": LANDINGS, "archives": SUMMARY}

    def keyed(self, name: str, rows: DataFrame) -> DataFrame | None:
        return _with_archive(rows).select(*rows.columns, _key()) if name == "files" else None

    def landings(self) -> DataFrame:
        """The archived files, to be cleaned like any landings."""
        return self.table("files")


def archive_raw(landings: DataFrame, archive: RawArchive) -> list[tuple[str, str]]:
    """Bring the archives up to date with the landings; returns those written, by folder and month.

    Which landing of a path is current is found without moving any text.
    """
    seen = _with_archive(landings.select("path", "file_id", "landed_at", F.octet_length("body").alias("size")))
    version = F.struct("landed_at", "file_id", "size")
    current = seen.groupBy("path", *ARCHIVE).agg(F.max(version).alias("v"), (F.count("*") - 1).alias("older"))
    mark = F.xxhash64("path", "v.landed_at", "v.file_id", "older").cast("decimal(38,0)")
    now = current.groupBy(*ARCHIVE).agg(F.count("*").alias("n_files"), F.sum("older").alias("n_older"),
                                        F.coalesce(F.sum("v.size"), F.lit(0)).cast("long").alias("n_bytes"), F.sum(mark).cast("decimal(38,0)").alias("digest"))
    changed = now.exceptAll(archive.table("archives")).persist()
    try:
        found = changed.select(*ARCHIVE, _key()).collect()
        if not found:
            return []
        wanted = current.join(changed.select(*ARCHIVE), [*ARCHIVE], "left_semi").select("path", "v.file_id", "v.landed_at")
        texts = landings.join(wanted, landings["path"].eqNullSafe(wanted["path"]) & landings["file_id"].eqNullSafe(wanted["file_id"])
                              & landings["landed_at"].eqNullSafe(wanted["landed_at"]), "left_semi")
        with archive.change():
            archive.replace_keys("files", texts, [r["key"] for r in found])
            others = archive.table("archives").join(changed.select(*ARCHIVE), [*ARCHIVE], "left_anti")
            archive.replace("archives", others.unionByName(changed))
        return sorted((r["folder"], r["month"]) for r in found)
    finally:
        changed.unpersist()
