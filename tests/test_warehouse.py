"""The warehouse store, its revisions and its sync, on readings made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brume import runs
from brume.jobs.load import apply_revisions, load_warehouse
from brume.jobs.sync import sync_if_changed
from brume.operators import facts as fx
from brume.operators.fingerprint import table_fingerprint
from brume.oracles import ORACLE_SQL
from brume.schemas import WAREHOUSE_TABLES
from brume.sinks import folders, warehouse as store
from brume.sinks.warehouse import FACTS, Warehouse

from support import TABLES, compare, data_dir, duck, rows_of_duck, rows_of_spark
from test_cleaning import LATER, T0, body, clean_of, entry

DAY = 86400


def _minutes(wh):
    star = wh.star()
    return {(r.abbr, str(r.date_utc), r.heure_utc): (r.aqi, r.pm10) for r in fx.facts_by_minute(star.facts, star.dim_ville, star.dim_date, star.dim_heure).collect()}


def test_many_small_loads_leave_few_folders_per_month(spark, work, monkeypatch):
    monkeypatch.setattr(folders, "MERGE", 3)
    wh = Warehouse(spark, f"{work}/wh")
    clean = clean_of(spark, [("raw/TSTA/a.json", body([entry(T0), entry(T0 + 40 * DAY)]), LATER, 1)])
    load_warehouse(spark, clean, wh, f"{work}/l")
    one = wh.table(FACTS).limit(1)
    for i in range(12):
        wh.add(FACTS, one.withColumn("heure_id", F.lit(100 + i)))
        wh.publish()
    again = Warehouse(spark, f"{work}/wh")
    assert again.version == wh.version and again.table(FACTS).count() == 14
    assert sum(p.table == FACTS and p.key is not None for p in again.parts) <= 6
    assert again.table(FACTS).select(*fx.FACT_KEYS).distinct().count() == 14


def test_new_ids_need_no_stored_ones(spark):
    keys = [(1, 1, 1), (1, 1, 2), (2 ** 24 - 1, 2 ** 20 - 1, 2 ** 18 - 1), (0, 1, 0), (1, 0, 0)]
    rows = spark.createDataFrame(keys, "ville_id long, date_id long, heure_id long")
    ids = [r.fait_id for r in fx.with_fact_ids(rows).collect()]
    assert len(set(ids)) == 5 and min(ids) >= 2 ** 62 and max(ids) < 2 ** 63
    large = [r.fait_id for r in fx.with_fact_ids(rows.withColumn("heure_id", F.lit(2 ** 18).cast("long")), max(ids)).collect()]
    assert len(set(large)) == 5 and min(large) > max(ids) and max(large) < 2 ** 63


def test_revisions_change_only_what_differs(spark, work):
    wh = Warehouse(spark, f"{work}/wh")
    first = [entry(T0, aqi=2), entry(T0 + 3600, aqi=2), entry(T0 + 40 * DAY, aqi=2)]
    load_warehouse(spark, clean_of(spark, [("raw/TSTA/a.json", body(first), LATER, 1)]), wh, f"{work}/l")
    ids = {(r.ville_id, r.date_id, r.heure_id): r.fait_id for r in wh.table(FACTS).collect()}
    other_month = {p.folder for p in wh.parts if p.key == "2026-09"}
    # The first reading is revised to a null, the second is gone, one is new and one has no AQI.
    now = clean_of(spark, [("raw/TSTA/b.json", body([entry(T0, aqi=2, pm10=None), entry(T0 + 7200, aqi=4), {"dt": T0 + 9000}, entry(T0 + 40 * DAY, aqi=2)]), LATER, 1)])
    changed = apply_revisions(spark, now, wh, f"{work}/r")
    assert sorted(r.change for r in changed.collect()) == ["added", "revised"]
    assert _minutes(wh) == {("TSTA", "2026-08-01", "06:00"): (2, None), ("TSTA", "2026-08-01", "07:00"): (2, 12.0),
                            ("TSTA", "2026-08-01", "08:00"): (4, 12.0), ("TSTA", "2026-09-10", "06:00"): (2, 12.0)}
    after = {(r.ville_id, r.date_id, r.heure_id): r.fait_id for r in Warehouse(spark, f"{work}/wh").table(FACTS).collect()}
    assert ids.items() <= after.items() and len(after) == 4
    assert other_month == {p.folder for p in wh.parts if p.key == "2026-09"}
    assert apply_revisions(spark, now, wh, f"{work}/again").isEmpty()


def test_attached_tables_are_revised_without_being_written(spark, work):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, f"{work}/wh")
    wh.attach({n: f"{folder}/{n}.parquet" for n in WAREHOUSE_TABLES})
    wh.publish()
    star = wh.star()
    some = fx.facts_by_minute(star.facts, star.dim_ville, star.dim_date, star.dim_heure).orderBy("date_utc", "abbr", "heure_utc").limit(3)
    at = F.to_timestamp(F.concat_ws(" ", F.col("date_utc").cast("string"), "heure_utc"))
    clean = some.withColumn("aqi", (F.col("aqi") % 5 + 1).cast("smallint")).withColumns(
        {"timestamp_utc": at, "ville": F.lit("x"), "pays": F.lit("FR"), "latitude": F.lit(1.0), "longitude": F.lit(1.0)})
    before = _minutes(wh)
    assert {r.change for r in apply_revisions(spark, clean, wh, f"{work}/r").collect()} == {"revised"}
    after = _minutes(Warehouse(spark, f"{work}/wh"))
    assert before.keys() == after.keys() and sum(before[k] != after[k] for k in before) == 3
    assert apply_revisions(spark, clean, wh, f"{work}/again").isEmpty()


def test_created_schema_is_empty_and_has_the_wide_view(spark, work):
    wh = Warehouse(spark, f"{work}/wh")
    assert wh.ensure_schema() == [*WAREHOUSE_TABLES] and wh.ensure_schema() == []
    assert spark.table(store.VIEW).count() == 0 and spark.table(store.VIEW).columns[:3] == ["fait_id", "ville", "abbr"]
    rows = {r.table: (r.created, r.n_rows) for r in runs.ensure_schema(spark, data_dir("sf0.001")).collect()}
    n = spark.read.parquet(f"{data_dir('sf0.001')}/{FACTS}.parquet").count()
    assert rows[FACTS] == (True, n) and rows[store.VIEW] == (False, n)


def test_sync_loads_only_changed_months(spark, work):
    entries = [entry(T0, aqi=2), entry(T0 + 40 * DAY, aqi=2)]
    clean = lambda rows: clean_of(spark, [("raw/TSTA/a.json", body(rows), LATER, 1)])
    wh, state = Warehouse(spark, f"{work}/wh"), f"{work}/state"
    first = sync_if_changed(spark, clean(entries), wh, f"{work}/1", state_path=state)
    assert (first.changed, first.facts_inserted, first.months) == (True, 2, ("2026-08", "2026-09"))
    assert first.digest == table_fingerprint(clean(entries)).first().digest
    again = sync_if_changed(spark, clean(entries), wh, f"{work}/2", state_path=state)
    assert (again.changed, again.facts_inserted, again.digest) == (False, 0, first.digest)
    more = entries + [entry(T0 + 40 * DAY + 3600, aqi=1)]
    next_ = sync_if_changed(spark, clean(more), wh, f"{work}/3", state_path=state)
    assert (next_.changed, next_.facts_inserted, next_.months) == (True, 1, ("2026-09",))
    given = sync_if_changed(spark, clean(more), wh, f"{work}/4", last_digest=first.digest, state_path=state)
    assert (given.changed, given.facts_inserted, given.months) == (True, 0, ("2026-08", "2026-09"))
    assert sync_if_changed(spark, clean([]), wh, f"{work}/5", state_path=state).facts_inserted == 0
    assert sync_if_changed(spark, clean(more), wh, f"{work}/6", state_path=state).changed is False


def test_a_failed_load_is_tried_again(spark, work, monkeypatch):
    from brume.jobs import sync

    clean = clean_of(spark, [("raw/TSTA/a.json", body([entry(T0)]), LATER, 1)])
    wh = Warehouse(spark, f"{work}/wh")
    with monkeypatch.context() as m:
        m.setattr(sync, "load_warehouse", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync_if_changed(spark, clean, wh, f"{work}/1", state_path=f"{work}/state")
    assert sync_if_changed(spark, clean, wh, f"{work}/2", state_path=f"{work}/state").facts_inserted == 1


def test_constraints_are_counted_from_one_scan_of_each_table(spark):
    # Every kind of rule is broken at least once.
    tables = {
        "dim_ville": spark.createDataFrame([(1, "A" * 101, "TSTA", "FR", 1.0, 2.0), (1, "B", "TSTA", "FR", 1.0, None), (2, "C", "TOOLONG", None, 1.0, 2.0), (None, "D", "TSTD", "FR", 1.0, 2.0)],
                                           WAREHOUSE_TABLES["dim_ville"]),
        "dim_date": spark.createDataFrame([(1, None, 1, 1, 1, 2026, 0, "lundi", "janvier"), (2, None, 1, 1, 1, 2026, 0, "un nom trop long", "janvier")], WAREHOUSE_TABLES["dim_date"]),
        "dim_heure": spark.createDataFrame([(1, "06:00", 6, 0, "matin"), (2, "06:00", 6, 0, "matin"), (3, "06:00", 6, 0, None)], WAREHOUSE_TABLES["dim_heure"]),
        FACTS: spark.createDataFrame([(i, v, d, h, a, *[1.0] * 8) for i, v, d, h, a in
                                      [(1, 1, 1, 1, 2), (1, 1, 1, 1, 2), (2, 1, 1, 1, None), (3, 9, 1, 1, 2), (4, 9, 2, 1, 2), (5, None, 7, 1, 2), (6, 1, 2, 3, 2)]], WAREHOUSE_TABLES[FACTS]),
    }
    checked = fx.check_constraints(tables)
    broken = {r.rule: r.violations for r in checked.collect() if r.violations}
    assert broken == {
        "dim_ville.ville_id.not_null": 1, "dim_ville.pays.not_null": 1, "dim_ville.longitude.not_null": 1, "dim_ville.ville.max_len": 1, "dim_ville.abbr.max_len": 1,
        "dim_ville.ville_id.unique": 2, "dim_ville.abbr.unique": 2, "dim_date.date_utc.not_null": 2, "dim_date.nom_jour.max_len": 1,
        "dim_heure.periode_journee.not_null": 1, "dim_heure.heure_utc.unique": 3, f"{FACTS}.aqi.not_null": 1, f"{FACTS}.ville_id.not_null": 1,
        f"{FACTS}.fait_id.unique": 2, f"{FACTS}.ville_id+date_id+heure_id.unique": 3, f"{FACTS}.ville_id.fk": 2, f"{FACTS}.date_id.fk": 1}
    assert checked.count() == len(fx.rule_names())
    folder = data_dir("sf0.001")
    plan = fx.check_constraints({n: spark.read.parquet(f"{folder}/{n}.parquet") for n in WAREHOUSE_TABLES})._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("FileScan parquet") == 4


#: Jobs that add facts to stored ones, and what they return.
ADDING = {
    "load_warehouse": lambda found: found,
    "append_new_facts": lambda found: found,
    "apply_revisions": lambda found: found.where("change = 'added'").select(*fx.MINUTE),
    "sync_if_changed": lambda found: found.select("facts_inserted"),
}


@pytest.mark.parametrize("name", ADDING)
def test_facts_are_added_whatever_the_stored_ids(spark, work, name):
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").coalesce(1)
        large = {c: F.col(c) + 10 ** 12 for c in fx.FACT_KEYS if c in rows.columns}
        rows.withColumns(large).write.parquet(f"{work}/{table}.parquet")
    con = duck(f"{work}/*")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{work}/{table}.parquet/*.parquet')")
    sql = ORACLE_SQL["load_warehouse" if name == "load_warehouse" else "append_new_facts"]
    sql = {"apply_revisions": f"SELECT {', '.join(fx.MINUTE)} FROM ({sql})", "sync_if_changed": f"SELECT count(*) AS facts_inserted FROM ({sql})"}.get(name, sql)
    assert compare(rows_of_spark(ADDING[name](getattr(runs, name)(spark, work))), rows_of_duck(con, sql)) == []


@pytest.mark.parametrize("name", [*ADDING, "resolve_fact_keys", "append_strict"])
def test_a_minute_counts_once_when_dimensions_hold_keys_twice(spark, work, name):
    # Made up for the test: every city, date and time has a second id, and half of the facts use it.
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").coalesce(1)
        second = {c: F.col(c) + 10 ** 12 for c in fx.FACT_KEYS if c in rows.columns}
        if table == FACTS:
            rows = rows.withColumns({c: F.when(F.col("fait_id") % 2 == 0, larger).otherwise(F.col(c)) for c, larger in second.items()})
        elif second:
            rows = rows.unionByName(rows.withColumns(second))
        rows.write.parquet(f"{work}/{table}.parquet")
    con = duck(f"{work}/*")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{work}/{table}.parquet/*.parquet')")
    sql = ORACLE_SQL[name if name in ("load_warehouse", "resolve_fact_keys", "append_strict") else "append_new_facts"]
    sql = {"apply_revisions": f"SELECT {', '.join(fx.MINUTE)} FROM ({sql})", "sync_if_changed": f"SELECT count(*) AS facts_inserted FROM ({sql})"}.get(name, sql)
    found = ADDING.get(name, lambda rows: rows)(getattr(runs, name)(spark, work))
    assert compare(rows_of_spark(found), rows_of_duck(con, sql)) == []
