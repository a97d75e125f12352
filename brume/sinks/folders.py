"""Tables as lists of Parquet folders, changed together.

Each change writes new folders and then publishes a new list, ``{root}/lists/{n}``,
of which the latest counts. So readers see all of a change or nothing of it, and
an interrupted job is repaired by running it again. One job at a time may change
a store. Folders that no list names any more stay on disk.

A table can be split by a key, such as the month: each change then adds a folder
per key that it touches, and jobs read and replace only the keys that concern
them. Once :data:`MERGE` folders of one key have been merged equally often, they
are merged into one, so a key never has many.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.sources.tables import stored

#: Folders of a key that are merged into one.
MERGE = 8
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Part:
    """A folder of a table. Attached ones lie elsewhere and are only read; rows of the keys in ``without`` no longer count."""

    table: str
    folder: str
    key: str | None = None
    merges: int = 0
    attached: bool = False
    without: tuple[str, ...] = ()


_PARTS = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("folder", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("merges", T.IntegerType()), T.StructField("attached", T.BooleanType()), T.StructField("without", T.ArrayType(T.StringType())),
])


class FolderStore:
    """The tables of a folder as last published, and the changes made through this object."""

    #: Columns of each table.
    schemas: dict[str, T.StructType] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # By default, listing more than 32 folders starts up to 10,000 tasks.
        spark.conf.set(_LISTING, str(min(int(spark.conf.get(_LISTING)), 4 * spark.sparkContext.defaultParallelism)))
        self.root = root.rstrip("/")
        self.version, self.parts = self._latest()
        self._attached: dict[str, DataFrame] = {}

    def keyed(self, name: str, rows: DataFrame) -> DataFrame | None:
        """``rows`` with the column ``key`` that splits the table, in the order to store them in; None if it isn't split."""
        return None

    def rows_of_keys(self, name: str, rows: DataFrame, keys: list[str], kept: bool) -> DataFrame:
        """The rows of an attached table that belong to some keys, or all others."""
        return self.keyed(name, rows).where(F.col("key").isin(keys) == F.lit(kept)).select(*rows.columns)

    def _list(self, version: int) -> list[Part]:
        rows = stored(self.spark, f"{self.root}/lists/{version}", _PARTS).collect()
        return [Part(**{**r.asDict(), "without": tuple(r["without"])}) for r in rows]

    def _latest(self) -> tuple[int, list[Part]]:
        """The last list: its number is doubled until there is none, then halved in between."""
        low, high, parts = 0, 1, []
        while found := self._list(high):
            low, high, parts = high, 2 * high, found
        while high - low > 1:
            middle = (low + high) // 2
            if found := self._list(middle):
                low, parts = middle, found
            else:
                high = middle
        return low, parts

    def publish(self) -> None:
        """Let readers see all changes made since the last time."""
        self._merge()
        rows = [(*asdict(p).values(),) for p in self.parts]
        self.spark.createDataFrame(rows, _PARTS).coalesce(1).write.mode("append").parquet(f"{self.root}/lists/{self.version + 1}")
        self.version += 1

    @contextmanager
    def change(self):
        """Publish the changes made inside all at once, or forget them if anything fails."""
        before = self.parts
        self.parts = list(before)
        try:
            yield
            if self.parts != before:
                self.publish()
        except BaseException:
            self.parts = before
            raise

    def emptied(self):
        """The same store without tables, to be filled anew; nobody sees that before it is published."""
        new = type(self).__new__(type(self))
        new.__dict__.update(self.__dict__, parts=[], _attached={})
        return new

    def attach(self, tables: dict[str, str]) -> None:
        """Read tables along that lie at other paths."""
        self.parts += [Part(name, path, attached=True) for name, path in tables.items()]

    def exists(self, name: str) -> bool:
        return any(p.table == name for p in self.parts)

    def conform(self, rows: DataFrame, name: str) -> DataFrame:
        """Columns of ``rows`` cast to the schema of table ``name``, in order."""
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields])

    def _outside(self, part: Part) -> DataFrame:
        if part.folder not in self._attached:
            self._attached[part.folder] = self.conform(self.spark.read.parquet(part.folder), part.table)
        rows = self._attached[part.folder]
        return self.rows_of_keys(part.table, rows, list(part.without), False) if part.without else rows

    def _read(self, parts: list[Part], name: str) -> DataFrame:
        own = [p.folder for p in parts if not p.attached]
        frames = [self.spark.read.schema(self.schemas[name]).parquet(*own)] if own else []
        frames += [self._outside(p) for p in parts if p.attached]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schemas[name])

    def table(self, name: str, keys: list[str] | None = None) -> DataFrame:
        """A whole table, or its rows of some keys. Attached tables aren't split, so their rows are picked one by one."""
        parts = [p for p in self.parts if p.table == name]
        if keys is None:
            return self._read(parts, name)
        rows = self._read([p for p in parts if p.key in keys], name)
        outside = [p for p in parts if p.attached]
        return rows.unionByName(self.rows_of_keys(name, self._read(outside, name), keys, True)) if outside else rows

    def _write(self, name: str, rows: DataFrame, merges: int = 0) -> tuple[list[Part], int]:
        """Write rows to a new folder, split by key; returns its parts and the number of rows."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}/{name}"
        keyed = self.keyed(name, self.conform(rows, name))
        if keyed is None:
            self.conform(rows, name).write.parquet(folder)
            return [Part(name, folder, merges=merges)], self.spark.read.schema(self.schemas[name]).parquet(folder).count()
        # Rebalancing gives a key few files, but splits a large one over several tasks.
        dealt = keyed.hint("rebalance", F.col("key"))
        dealt.sortWithinPartitions("key", *keyed.columns[:3]).write.partitionBy("key").parquet(folder)
        schema = T.StructType([*self.schemas[name], T.StructField("key", T.StringType())])
        counts = self.spark.read.schema(schema).parquet(folder).groupBy("key").count().collect()
        return [Part(name, f"{folder}/key={r['key']}", r["key"], merges) for r in counts], sum(r["count"] for r in counts)

    def add(self, name: str, rows: DataFrame) -> int:
        """Add rows; returns their number."""
        parts, n = self._write(name, rows)
        if n or not self.exists(name):
            self.parts += parts
        return n

    def create_empty(self, name: str) -> None:
        folder = f"{self.root}/data/{uuid.uuid4().hex}/{name}"
        self.spark.createDataFrame([], self.schemas[name]).write.parquet(folder)
        self.parts.append(Part(name, folder))

    def replace_keys(self, name: str, rows: DataFrame, keys: list[str]) -> int:
        """Put ``rows`` in the place of all rows of some keys; returns their number."""
        parts, n = self._write(name, rows)
        gone = set(keys)
        kept = [replace(p, without=tuple(sorted({*p.without, *keys}))) if p.table == name and p.attached else p
                for p in self.parts if p.table != name or p.attached or p.key not in gone]
        self.parts = kept + parts
        return n

    def replace(self, name: str, rows: DataFrame) -> int:
        """Put ``rows`` in the place of a whole table; returns their number."""
        parts, n = self._write(name, rows)
        self.parts = [p for p in self.parts if p.table != name] + parts
        return n

    def _merge(self) -> None:
        groups: dict[tuple, list[Part]] = {}
        for p in self.parts:
            if not p.attached:
                groups.setdefault((p.table, p.merges, p.key), []).append(p)
        full: dict[tuple, list[Part]] = {}
        for (table, merges, _), parts in groups.items():
            if len(parts) >= MERGE:
                full.setdefault((table, merges), []).extend(parts)
        for (table, merges), parts in full.items():
            merged, _ = self._write(table, self._read(parts, table), merges + 1)
            gone = set(parts)
            self.parts = [p for p in self.parts if p not in gone] + merged
