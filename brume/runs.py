"""Jobs over a folder of tables, one function per job, each ``(spark, tables_dir, ...)``.

The folder holds ``{name}.parquet`` for ``raw_files`` (landings),
``aq_sites`` (the location catalog), ``fetch_attempts`` (the collector's
request log) and the stored warehouse (``dim_ville``, ``dim_date``,
``dim_heure``, ``fait_qualite_air``). Inputs are only read; anything a job
writes goes to a fresh folder under the session's checkpoint folder. A job that
changes the stored warehouse reads its tables where they are and puts new files there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.jobs.archive import RawArchive, archive_raw as _archive
from brume.jobs.clean import CleanBuild, build_clean as _build_clean
from brume.jobs.load import StrictLoadConflict, load_strict as _load_strict
from brume.jobs.load import apply_revisions as _revise, load_warehouse as _load, rebuild_warehouse as _rebuild
from brume.jobs.sync import sync_if_changed as _sync
from brume.operators import calendar_summary as cal
from brume.operators import dimensions as dims
from brume.operators import episodes as ep
from brume.operators import facts as fx
from brume.operators import readings as rd
from brume.operators import rebuild_preview as rb
from brume.operators import reports as rp
from brume.operators.fingerprint import table_fingerprint as _fingerprint
from brume.operators.forecast import forecast_pm25 as _forecast
from brume.operators.requests import failed_requests as _failed, run_summary as _run_summary
from brume.operators.catalog import catalog_mismatch as _mismatch
from brume.plans import gaps
from brume.plans import requests as rq
from brume.schemas import CLEAN, WAREHOUSE_TABLES
from brume.session import scratch_dir
from brume.sinks.csv import export_by_city as _export_by_city, read_clean_csv_text, typed_clean
from brume.sinks.warehouse import VIEW, Warehouse
from brume.sources.landings import current_parsed, parse_landings
from brume.sources.tables import TableFolder


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_parsed(TableFolder(spark, tables_dir).raw_files())


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings, computed where they are used and not stored."""
    return rd.clean_from_landings(_current(spark, tables_dir))


def _stored_star(spark: SparkSession, tables_dir: str) -> rp.Star:
    t = TableFolder(spark, tables_dir)
    return rp.Star.of(t.read("fait_qualite_air"), t.read("dim_ville"), t.read("dim_date"),
                      t.read("dim_heure"))


def clean_build(spark: SparkSession, tables_dir: str, name: str = "clean",
                export_csv: bool = False) -> CleanBuild:
    """Build (and store) the clean table of a folder's landings."""
    out = scratch_dir(spark, name)
    return _build_clean(spark, TableFolder(spark, tables_dir).raw_files(), out, export_csv=export_csv)


def restored_warehouse(spark: SparkSession, tables_dir: str, name: str = "warehouse") -> Warehouse:
    """A warehouse that holds the folder's stored tables; changes go to files of its own."""
    t = TableFolder(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, name))
    wh.attach({n: t.path(n) for n in WAREHOUSE_TABLES})
    wh.publish()
    return wh


# Raw landings


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.scan_raw(parse_landings(TableFolder(spark, tables_dir).raw_files()))


def reject_unusable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.rejections(rd.classify_entries(_current(spark, tables_dir)))


def flatten_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.readings(rd.classify_entries(_current(spark, tables_dir)))


def build_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean table with its quarantine and CSV export; returns the stored table."""
    return clean_build(spark, tables_dir, "build_clean", export_csv=True).clean()


def clean_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the clean table as CSV and read it back typed; failed casts are stored."""
    build = clean_build(spark, tables_dir, "clean_csv_roundtrip", export_csv=True)
    typed, errors = typed_clean(read_clean_csv_text(spark, build.csv_path))
    errors.write.mode("overwrite").parquet(f"{build.out_dir}/cast_errors")
    return typed


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.revision_audit(flatten_readings(spark, tables_dir))


def approx_readings_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.approx_readings_per_city(flatten_readings(spark, tables_dir))


def catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return _mismatch(clean, TableFolder(spark, tables_dir).aq_sites())


def minute_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.minute_duplicates(_clean(spark, tables_dir))


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fingerprint(_clean(spark, tables_dir))


def export_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV folder per configured location; returns the exported rows read back."""
    build = clean_build(spark, tables_dir, "export_by_city")
    out = f"{build.out_dir}/by_city"
    _export_by_city(build.clean(), TableFolder(spark, tables_dir).aq_sites(), out)
    typed, errors = typed_clean(read_clean_csv_text(spark, out, extra=("file_name",)),
                                extra=("file_name",))
    errors.write.mode("overwrite").parquet(f"{build.out_dir}/cast_errors")
    return typed


def archive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the landings into archives and rebuild the clean table from them; returns a row per archive."""
    out = scratch_dir(spark, "archive_raw")
    archive = RawArchive(spark, f"{out}/archive")
    _archive(TableFolder(spark, tables_dir).raw_files(), archive)
    _build_clean(spark, archive.landings(), f"{out}/clean")
    return archive.table("archives").drop("digest")


def forecast_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's hourly PM2.5 of every location, and the forecasts of the last 30 days beside what was read."""
    return _forecast(clean_build(spark, tables_dir, "forecast_pm25").clean())


# Dimensions and facts


def build_dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.build_dim_city(_clean(spark, tables_dir))


def build_dim_date(spark: SparkSession, tables_dir: str, legacy_day_names: bool = False) -> DataFrame:
    return dims.build_dim_date(_clean(spark, tables_dir),
                               legacy_day_names)


def build_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.build_dim_time(_clean(spark, tables_dir))


def extend_dim_ville(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return dims.extend_dim_city(clean, TableFolder(spark, tables_dir).read("dim_ville"))


def extend_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return dims.extend_dim_date(clean, TableFolder(spark, tables_dir).read("dim_date"))


def extend_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return dims.extend_dim_time(clean, TableFolder(spark, tables_dir).read("dim_heure"))


def _extended_dims(spark: SparkSession, tables_dir: str, clean: DataFrame, scratch: str):
    """Stored dimensions plus the new rows of ``clean``, materialised and size-checked."""
    t = TableFolder(spark, tables_dir)
    sides = []
    for name, extend in (("dim_ville", dims.extend_dim_city), ("dim_date", dims.extend_dim_date),
                         ("dim_heure", dims.extend_dim_time)):
        stored = t.read(name)
        path = f"{scratch}/{name}"
        stored.unionByName(extend(clean, stored)).write.mode("overwrite").parquet(path)
        sides.append(spark.read.parquet(path))
    return sides


def resolve_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = clean_build(spark, tables_dir, "resolve_fact_keys")
    clean = build.clean()
    ville, date, heure = _extended_dims(spark, tables_dir, clean, f"{build.out_dir}/dims")
    resolved = fx.resolve_fact_keys(fx.valid_rows(clean), ville, date, heure)
    return resolved.select("abbr", "timestamp_utc", "ville_id", "date_id", "heure_id")


def append_new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the new facts to the stored warehouse; returns the added minutes."""
    build = clean_build(spark, tables_dir, "append_new_facts")
    wh = restored_warehouse(spark, tables_dir, "append_new_facts_wh")
    _load(spark, build.clean(), wh, f"{build.out_dir}/load")
    star = wh.star()
    return fx.facts_by_minute(wh.own_facts(), star.dim_ville, star.dim_date, star.dim_heure)


def append_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A strict load into the stored warehouse; returns its conflicts (nothing is written then)."""
    build = clean_build(spark, tables_dir, "append_strict")
    wh = restored_warehouse(spark, tables_dir, "append_strict_wh")
    try:
        _load_strict(spark, build.clean(), wh, f"{build.out_dir}/strict")
    except StrictLoadConflict as conflict:
        return conflict.conflicts
    return spark.read.parquet(f"{build.out_dir}/strict/conflicts")


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load into the stored warehouse; returns the facts after it."""
    build = clean_build(spark, tables_dir, "load_warehouse")
    wh = restored_warehouse(spark, tables_dir, "load_warehouse_wh")
    _load(spark, build.clean(), wh, f"{build.out_dir}/load")
    star = wh.star()
    return fx.facts_by_minute(star.facts, star.dim_ville, star.dim_date, star.dim_heure)


def rebuilt_star(spark: SparkSession, tables_dir: str, name: str) -> tuple[Warehouse, DataFrame]:
    build = clean_build(spark, tables_dir, name)
    wh = Warehouse(spark, scratch_dir(spark, f"{name}_wh"))
    _rebuild(spark, build.clean(), wh, f"{build.out_dir}/rebuild")
    return wh, build.clean()


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = rebuilt_star(spark, tables_dir, "rebuild_warehouse")
    if not wh.exists("fait_qualite_air"):
        return spark.createDataFrame([], _MINUTE_ROWS)
    star = wh.star()
    return fx.facts_by_minute(star.facts, star.dim_ville, star.dim_date, star.dim_heure)


def apply_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the stored warehouse by the landings; returns all facts after it, each with its ``change``."""
    build = clean_build(spark, tables_dir, "apply_revisions")
    wh = restored_warehouse(spark, tables_dir, "apply_revisions_wh")
    changed = _revise(spark, build.clean(), wh, f"{build.out_dir}/revisions")
    star = wh.star()
    facts = star.facts.join(changed, "fait_id", "left").withColumn("change", F.coalesce("change", F.lit("kept")))
    return fx.facts_by_minute(facts, star.dim_ville, star.dim_date, star.dim_heure, ("change",))


_MINUTE_ROWS = T.StructType([f for f in CLEAN.fields if f.name in {*fx.MINUTE, *fx.MEASURES}])


def worst_days_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = rebuilt_star(spark, tables_dir, "worst_days_from_raw")
    wh.ensure_schema()
    return rp.worst_days(wh.star())


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return fx.check_constraints({n: t.read(n) for n in WAREHOUSE_TABLES})


def ensure_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the warehouse tables in a new folder, seeded from the stored ones.

    Returns one row per table with whether it was created empty and its row count.
    """
    wh = Warehouse(spark, scratch_dir(spark, "ensure_schema"))
    created = set(wh.ensure_schema())
    t = TableFolder(spark, tables_dir)
    for name in WAREHOUSE_TABLES:
        wh.add(name, t.read(name))
    wh.publish()
    wh.register_views()
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(n).alias("table"), F.lit(n in created).alias("created"), "n_rows")
              for n in [*WAREHOUSE_TABLES, VIEW]]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reports over the stored warehouse


def total_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.total_readings(_stored_star(spark, tables_dir))


def readings_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.readings_per_city(_stored_star(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.date_coverage(_stored_star(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.latest_readings(_stored_star(spark, tables_dir))


def pollutant_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.pollutant_means(_stored_star(spark, tables_dir))


def aqi_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.aqi_distribution(_stored_star(spark, tables_dir))


def worst_days(spark: SparkSession, tables_dir: str, threshold: float = 3.0, limit: int = 10) -> DataFrame:
    return rp.worst_days(_stored_star(spark, tables_dir), threshold, limit)


def aqi_by_day_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.aqi_by_day_period(_stored_star(spark, tables_dir))


def pm_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.pm_correlation(_stored_star(spark, tables_dir))


def latest_by_max_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.latest_by_max_ids(_stored_star(spark, tables_dir))


def full_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _stored_star(spark, tables_dir)
    return fx.full_view(star.facts, star.dim_ville, star.dim_date, star.dim_heure)


def warehouse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine reports together, one row per value."""
    star = _stored_star(spark, tables_dir)
    return rp.warehouse_reports(star.condensed(f"{scratch_dir(spark, 'warehouse_reports')}/sums"))


def bad_air_episodes(spark: SparkSession, tables_dir: str, threshold: int = 3, max_gap: int = 60) -> DataFrame:
    return ep.bad_air_episodes(_stored_star(spark, tables_dir), threshold, max_gap)


def calendar_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.calendar_summary(_stored_star(spark, tables_dir))


def rebuild_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, what ``rebuild_warehouse`` would change in the stored facts."""
    return rb.rebuild_preview(_clean(spark, tables_dir), _stored_star(spark, tables_dir))


# Request log


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_summary(TableFolder(spark, tables_dir).fetch_attempts())


def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _failed(TableFolder(spark, tables_dir).fetch_attempts())


# Collection plans


def location_select(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    return rq.location_select(TableFolder(spark, tables_dir).aq_sites(), code)


def latest_landing(spark: SparkSession, tables_dir: str):
    """The time of the latest landing, as UTC text: the collector's clock when the folder was captured."""
    return TableFolder(spark, tables_dir).raw_files().agg(F.max("landed_at").cast("string")).first()[0]


def backfill_plan(spark: SparkSession, tables_dir: str, as_of=None, n: int = 12,
                  force: bool = False, code: str | None = None) -> DataFrame:
    """Month requests per location; ``as_of`` defaults to the latest landing time."""
    t = TableFolder(spark, tables_dir)
    as_of = as_of or latest_landing(spark, tables_dir) or rq.now_utc()
    plan = rq.backfill_plan(t.aq_sites(), t.raw_files().select("path"), as_of, n, force, code)
    return plan.drop("latitude", "longitude")


def hourly_plan(spark: SparkSession, tables_dir: str, hour=None) -> DataFrame:
    """One-hour requests per location; ``hour`` defaults to the current hour."""
    return rq.hourly_plan(TableFolder(spark, tables_dir).aq_sites(), hour or rq.now_utc())


def snapshot_plan(spark: SparkSession, tables_dir: str, run_at=None) -> DataFrame:
    """Current-conditions requests per location; ``run_at`` defaults to now."""
    return rq.snapshot_plan(TableFolder(spark, tables_dir).aq_sites(), run_at or rq.now_utc())


def gap_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History requests for the hours in which a configured location has no clean reading."""
    t = TableFolder(spark, tables_dir)
    return gaps.gap_requests(_clean(spark, tables_dir), t.aq_sites(), t.fetch_attempts())


def sync_if_changed(spark: SparkSession, tables_dir: str, last_digest: str | None = None) -> DataFrame:
    """Load the stored warehouse only when the clean digest differs from ``last_digest``."""
    build = clean_build(spark, tables_dir, "sync_if_changed")
    wh = restored_warehouse(spark, tables_dir, "sync_if_changed_wh")
    result = _sync(spark, build.clean(), wh, build.out_dir, last_digest,
                   state_path=f"{build.out_dir}/digest_state")
    return spark.createDataFrame([(result.digest, result.changed, result.facts_inserted)],
                                 "digest string, changed boolean, facts_inserted bigint")
