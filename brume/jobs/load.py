"""Load clean readings into the warehouse: incrementally, from scratch, or as revisions.

The incremental load extends the dimensions with unseen keys, then adds the
earliest reading of every city minute that no stored fact holds. Stored facts
are never revised by it; later versions of a reading reach the warehouse through
:func:`apply_revisions`, which keeps facts that the clean rows no longer hold,
or through a rebuild, which doesn't. Rows without an AQI are quarantined, not
loaded. Each job publishes all of its changes at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.operators import dimensions as dims
from brume.operators import facts as fx
from brume.sinks.warehouse import FACTS, MONTH, Warehouse


@dataclass
class LoadReport:
    attempted: int
    inserted: int
    rejected: int
    new_cities: int = 0
    new_dates: int = 0
    new_times: int = 0


def months_of(rows: DataFrame) -> list[str]:
    """The months (``yyyy-MM``) in which rows with ``date_utc`` lie."""
    return sorted(r[0] for r in rows.select(F.date_format("date_utc", MONTH)).distinct().collect() if r[0])


def _reject(spark: SparkSession, clean: DataFrame, scratch: str) -> int:
    """Store the rows that can't be loaded; returns their number."""
    fx.invalid_rows(clean).write.mode("overwrite").parquet(f"{scratch}/rejected_rows")
    return spark.read.parquet(f"{scratch}/rejected_rows").count()


def _extend_dimensions(clean: DataFrame, wh: Warehouse) -> tuple[int, int, int]:
    """Add the unseen cities, dates and times of day; returns how many of each."""
    return (wh.add("dim_ville", dims.extend_dim_city(clean, wh.table("dim_ville"))),
            wh.add("dim_date", dims.extend_dim_date(clean, wh.table("dim_date"))),
            wh.add("dim_heure", dims.extend_dim_time(clean, wh.table("dim_heure"))))


def _resolved(rows: DataFrame, wh: Warehouse) -> DataFrame:
    return fx.resolve_fact_keys(rows, wh.table("dim_ville"), wh.table("dim_date"), wh.table("dim_heure"))


def _stored(wh: Warehouse, months: list[str], more: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """The facts of some months by minute."""
    return fx.facts_by_minute(wh.table(FACTS, months), wh.table("dim_ville"), wh.table("dim_date"), wh.table("dim_heure"), more, how)


def load_warehouse(spark: SparkSession, clean: DataFrame, wh: Warehouse, scratch: str) -> LoadReport:
    """Extend dimensions, then add new facts; a second run adds nothing.

    Dimensions are extended from every clean row, facts only from rows with an
    AQI. ``clean`` should be a stored table (it is read several times).
    """
    wh.create_missing()
    valid = fx.valid_rows(clean)
    n_rejected = _reject(spark, clean, scratch)
    attempted = valid.count()
    if attempted == 0:
        return LoadReport(0, 0, n_rejected)
    with wh.change():
        added = _extend_dimensions(clean, wh)
        fresh = fx.new_facts(_resolved(valid, wh), _stored(wh, months_of(valid)))
        inserted = wh.add(FACTS, fx.as_fact_rows(fx.with_fact_ids(fresh, fx.largest_id(wh.table(FACTS)))))
    return LoadReport(attempted, inserted, n_rejected, *added)


def rebuild_warehouse(spark: SparkSession, clean: DataFrame, wh: Warehouse,
                      scratch: str) -> LoadReport | None:
    """Replace all four tables from the clean rows alone; dimension ids restart at 1.

    The old tables stay in use until all new ones are written. Without clean
    rows, None is returned before anything is touched. Rows without an AQI give
    dimension rows but no facts.
    """
    if clean.isEmpty():
        return None
    valid = fx.valid_rows(clean)
    n_rejected = _reject(spark, clean, scratch)
    new = wh.emptied()
    added = [new.add("dim_ville", dims.build_dim_city(clean)), new.add("dim_date", dims.build_dim_date(clean)),
             new.add("dim_heure", dims.build_dim_time(clean))]
    inserted = new.add(FACTS, fx.as_fact_rows(fx.with_fact_ids(fx.first_per_minute(_resolved(valid, new)))))
    new.publish()
    wh.version, wh.parts = new.version, new.parts
    wh.create_missing()
    return LoadReport(valid.count(), inserted, n_rejected, *added)


def apply_revisions(spark: SparkSession, clean: DataFrame, wh: Warehouse, scratch: str) -> DataFrame:
    """Bring revised readings and new minutes into the facts; returns ``fait_id`` and ``change`` of those.

    A fact's AQI and pollutants are replaced as a whole, nulls included, by
    those of the earliest clean reading of its minute. Facts without a clean
    reading stay, and ids never change. Only months with a change are written
    anew. ``change`` is ``revised`` or ``added``; all other facts are kept.
    """
    wh.create_missing()
    valid = fx.valid_rows(clean)
    _reject(spark, clean, scratch)
    with wh.change():
        _extend_dimensions(clean, wh)
        fresh = fx.with_fact_ids(fx.first_per_minute(_resolved(valid, wh)), fx.largest_id(wh.table(FACTS)))
        values = F.struct(*fx.MEASURES)
        ids = [*fx.FACT_KEYS, "fait_id"]
        new = fresh.select(*fx.MINUTE, F.struct(*ids).alias("new_ids"), values.alias("new"))
        old = _stored(wh, months_of(valid), (*ids,), "left").select(*fx.MINUTE, F.struct(*ids).alias("old_ids"), values.alias("old"))
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")), "revised"))
        both = old.join(new, fx.MINUTE, "full").select(F.coalesce("old_ids", "new_ids").alias("ids"), "old", "new", change.alias("change")).select("ids.*", "old", "new", "change")
        both.write.mode("overwrite").parquet(f"{scratch}/compared")
        both = spark.read.schema(both.schema).parquet(f"{scratch}/compared")

        changed = both.where(F.col("change").isNotNull())
        dates = wh.table("dim_date").select("date_id", "date_utc")
        months = months_of(changed.join(dates, "date_id"))
        if months:
            now = F.coalesce("new", "old")
            rows = both.join(dates.where(F.date_format("date_utc", MONTH).isin(months)), "date_id", "left_semi").select(
                *ids, *[now[m].alias(m) for m in fx.MEASURES])
            wh.replace_keys(FACTS, rows, months)
    return changed.select("fait_id", "change")


class StrictLoadConflict(RuntimeError):
    """A strict load found stored or repeated fact keys and wrote nothing."""

    def __init__(self, conflicts: DataFrame, n: int):
        super().__init__(f"{n} fact keys are already stored or repeated in the batch")
        self.conflicts = conflicts
        self.n = n


def strict_conflicts_of(spark: SparkSession, clean: DataFrame, wh: Warehouse) -> DataFrame:
    """Minute keys of the valid clean rows that are stored already or repeated in the batch."""
    rows = fx.valid_rows(clean).select(*fx.MINUTE)
    return fx.strict_conflicts(rows, _stored(wh, months_of(rows)))


def load_strict(spark: SparkSession, clean: DataFrame, wh: Warehouse, scratch: str) -> LoadReport:
    """The load without conflict handling: any stored or repeated key fails it before any write.

    The conflicts are materialised first; when there are none the load proceeds
    as :func:`load_warehouse` (which then has nothing to skip).
    """
    wh.create_missing()
    path = f"{scratch}/conflicts"
    strict_conflicts_of(spark, clean, wh).write.mode("overwrite").parquet(path)
    conflicts = spark.read.parquet(path)
    n = conflicts.count()
    if n:
        raise StrictLoadConflict(conflicts, n)
    return load_warehouse(spark, clean, wh, f"{scratch}/load")
