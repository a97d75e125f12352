"""Cleaning, loading and reporting rules on small landings built here.

All locations, readings and file names below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from brume.jobs.clean import build_clean
from brume.jobs.load import load_warehouse, months_of, rebuild_warehouse
from brume.operators import dimensions as dims
from brume.operators import readings as rd
from brume.operators import reports as rp
from brume.operators.fingerprint import table_fingerprint
from brume.schemas import LANDINGS
from brume.sinks.csv import read_clean_csv_text, typed_clean
from brume.sinks.warehouse import FACTS, Warehouse
from brume.sources.landings import current_parsed

META = {"ville": "Testville", "abbr": "TSTA", "pays": "FR", "lat": 45.5, "lon": 4.25,
        "type": "collecte_horaire"}


def entry(dt, aqi=2, **values):
    comps = {"co": 200.0, "no": 1.5, "no2": 10.0, "o3": 50.0, "so2": 2.0, "pm2_5": 8.0,
             "pm10": 12.0, "nh3": 1.0}
    comps.update(values)
    out = {"main": {"aqi": aqi}, "components": comps}
    if dt is not None:
        out["dt"] = dt
    return out


def body(entries, meta=META, coord=(4.0, 45.0)):
    doc = {"coord": {"lon": coord[0], "lat": coord[1]}, "list": entries}
    if meta is not None:
        doc["_meta"] = meta
    return json.dumps(doc)


def landings(spark, rows):
    """rows: (path, body, landed_at, file_id)."""
    data = [(fid, path, text, landed) for path, text, landed, fid in rows]
    return spark.createDataFrame(data, LANDINGS)


T0 = 1785564000  # 2026-08-01 06:00:00 UTC
LATER = datetime(2026, 8, 2, 0, 0, 0)


def clean_of(spark, rows):
    return rd.clean_from_landings(current_parsed(landings(spark, rows)))


def test_later_path_wins_whole_row_nulls_included(spark):
    rows = [("raw/TSTA/TSTA_20260801T060000Z.json", body([entry(T0, aqi=3)]), LATER, 1),
            ("raw/TSTA/TSTA_20260801T070000Z.json", body([entry(T0, aqi=4, pm10=None)]), LATER, 2)]
    out = clean_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["aqi"] == 4 and out[0]["pm10"] is None


def test_same_key_twice_in_one_list_keeps_later_position(spark):
    rows = [("raw/TSTA/TSTA_20260801T060000Z.json", body([entry(T0, aqi=1), entry(T0, aqi=5)]), LATER, 1)]
    assert [r["aqi"] for r in clean_of(spark, rows).collect()] == [5]


def test_backfill_file_sorts_after_hourly_and_wins(spark):
    rows = [("raw/TSTA/TSTA_20260801T060000Z.json", body([entry(T0, aqi=1)]), LATER, 1),
            ("raw/TSTA/TSTA_history_20260801_20260831.json", body([entry(T0, aqi=4)]), LATER, 2)]
    assert [r["aqi"] for r in clean_of(spark, rows).collect()] == [4]


def test_relanded_path_replaces_earlier_landing(spark):
    path = "raw/TSTA/TSTA_20260801T060000Z.json"
    rows = [(path, body([entry(T0, aqi=1)]), datetime(2026, 8, 1, 7), 9),
            (path, body([entry(T0, aqi=2)]), datetime(2026, 8, 3, 7), 3)]
    assert [r["aqi"] for r in clean_of(spark, rows).collect()] == [2]


def test_unusable_files_and_entries_are_quarantined_with_reasons(spark):
    rows = [("raw/TSTA/a.json", body([entry(T0)])[:40], LATER, 1),
            ("raw/TSTA/b.json", "", LATER, 2),
            ("raw/TSTA/c.json", json.dumps({"_meta": META}), LATER, 3),
            ("raw/TSTA/d.json", body([]), LATER, 4),
            ("raw/TSTA/e.json", body([entry(T0)], meta=None), LATER, 5),
            ("raw/TSTA/f.json", body([entry(None), entry(0), entry(T0)]), LATER, 6)]
    classified = rd.classify_entries(current_parsed(landings(spark, rows)))
    rejected = {(r["path"], r["pos"], r["reason"]) for r in rd.rejections(classified).collect()}
    assert rejected == {("raw/TSTA/a.json", None, "unparsable"), ("raw/TSTA/b.json", None, "unparsable"),
                        ("raw/TSTA/c.json", None, "no_list"), ("raw/TSTA/d.json", None, "no_list"),
                        ("raw/TSTA/e.json", None, "no_code"), ("raw/TSTA/f.json", 0, "no_dt")}
    kept = rd.readings(classified).orderBy("src_pos").collect()
    assert [r["src_pos"] for r in kept] == [1, 2]
    assert kept[0]["timestamp_utc"] == datetime(1970, 1, 1)


def test_missing_components_meta_coordinates_and_zero(spark):
    no_components = {"main": {"aqi": 2}, "dt": T0}
    rows = [("raw/TSTA/a.json", body([no_components, entry(T0 + 60, no=0)], coord=(9.0, 9.0)), LATER, 1)]
    out = {r["timestamp_utc"]: r for r in clean_of(spark, rows).collect()}
    first = out[datetime(2026, 8, 1, 6, 0)]
    assert all(first[p] is None for p in ["co", "no", "pm10"])
    assert (first["latitude"], first["longitude"]) == (45.5, 4.25)
    assert out[datetime(2026, 8, 1, 6, 1)]["no"] == 0.0


def test_csv_round_trip_keeps_zero_spaces_and_quotes(spark, work):
    meta = dict(META, ville=' Saint-"Quoted", Éa  ')
    rows = [("raw/TSTA/a.json", body([entry(T0, no=0, pm10=None)], meta=meta), LATER, 1)]
    build = build_clean(spark, landings(spark, rows), work)
    typed, errors = typed_clean(read_clean_csv_text(spark, build.csv_path))
    back = typed.collect()[0]
    assert back["ville"] == meta["ville"] and back["no"] == 0.0 and back["pm10"] is None
    assert back["timestamp_utc"] == datetime(2026, 8, 1, 6, 0)
    assert errors.count() == 0


def test_calendar_names_and_legacy_shift(spark):
    clean = spark.createDataFrame([(date(2026, 8, 1),)], "date_utc date")
    right = dims.build_dim_date(clean).collect()[0]
    legacy = dims.build_dim_date(clean, legacy_day_names=True).collect()[0]
    assert (right["jour_semaine"], right["nom_jour"], right["nom_mois"], right["trimestre"]) == \
        (5, "samedi", "aout", 3)
    assert legacy["nom_jour"] == "vendredi"


def test_periods_of_the_day_are_utc(spark):
    times = spark.createDataFrame([(t,) for t in ["05:59", "06:00", "11:59", "12:00", "17:59", "18:00"]],
                                  "heure_utc string")
    got = {r["heure_utc"]: r["periode_journee"] for r in dims.build_dim_time(times).collect()}
    assert got == {"05:59": "nuit", "06:00": "matin", "11:59": "matin", "12:00": "apres-midi",
                   "17:59": "apres-midi", "18:00": "soiree"}


def test_load_is_idempotent_keeps_first_value_and_rebuild_applies_revisions(spark, work):
    path = "raw/TSTA/TSTA_20260801T060000Z.json"
    first = [(path, body([entry(T0, aqi=2), entry(T0 + 4, aqi=5)]), datetime(2026, 8, 1, 7), 1)]
    wh = Warehouse(spark, f"{work}/wh")
    b1 = build_clean(spark, landings(spark, first), f"{work}/c1", export_csv=False)
    assert b1.clean().count() == 2
    r1 = load_warehouse(spark, b1.clean(), wh, f"{work}/l1")
    assert (r1.attempted, r1.inserted) == (2, 1)
    assert wh.table("fait_qualite_air").collect()[0]["aqi"] == 2
    assert load_warehouse(spark, b1.clean(), wh, f"{work}/l2").inserted == 0
    revised = first + [(path, body([entry(T0, aqi=3)]), datetime(2026, 8, 2, 7), 2)]
    b2 = build_clean(spark, landings(spark, revised), f"{work}/c2", export_csv=False)
    load_warehouse(spark, b2.clean(), wh, f"{work}/l3")
    assert wh.table("fait_qualite_air").collect()[0]["aqi"] == 2
    rebuilt = Warehouse(spark, f"{work}/wh2")
    rebuild_warehouse(spark, b2.clean(), rebuilt, f"{work}/r")
    assert rebuilt.table("fait_qualite_air").collect()[0]["aqi"] == 3


def test_interrupted_rebuild_leaves_the_old_tables_in_use(spark, work, monkeypatch):
    clean = clean_of(spark, [("raw/TSTA/a.json", body([entry(T0, aqi=2)]), LATER, 1)])
    revised = clean_of(spark, [("raw/TSTA/a.json", body([entry(T0, aqi=3)]), LATER, 1)])
    wh = Warehouse(spark, f"{work}/wh")
    load_warehouse(spark, clean, wh, f"{work}/l")
    stored = lambda: [r["aqi"] for r in Warehouse(spark, f"{work}/wh").table("fait_qualite_air").collect()]
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuild_warehouse(spark, revised, wh, f"{work}/r1")
    assert stored() == [2]
    rebuild_warehouse(spark, revised, wh, f"{work}/r2")
    assert stored() == [3]


def test_load_reads_only_the_months_it_brings(spark, work):
    wh = Warehouse(spark, f"{work}/wh")
    rows = [("raw/TSTA/a.json", body([entry(T0), entry(T0 + 40 * 86400)]), LATER, 1)]
    load_warehouse(spark, clean_of(spark, rows), wh, f"{work}/l")
    batch = clean_of(spark, [("raw/TSTA/b.json", body([entry(T0 + 3600)]), LATER, 2)])
    held = wh.table(FACTS, months_of(batch))
    assert held.count() == 1 and {f.split("key=")[1][:7] for f in held.inputFiles()} == {"2026-08"}


def test_later_load_of_older_date_keeps_ids(spark, work):
    wh = Warehouse(spark, f"{work}/wh")
    new = [("raw/TSTA/b.json", body([entry(T0 + 86400)]), LATER, 1)]
    load_warehouse(spark, clean_of(spark, new), wh, f"{work}/l1")
    before = {r["date_utc"]: r["date_id"] for r in wh.table("dim_date").collect()}
    old = [("raw/TSTA/a.json", body([entry(T0 - 86400)]), LATER, 2)]
    load_warehouse(spark, clean_of(spark, old), wh, f"{work}/l2")
    after = {r["date_utc"]: r["date_id"] for r in wh.table("dim_date").collect()}
    assert all(after[d] == i for d, i in before.items()) and max(after.values()) == max(before.values()) + 1


def _star(spark, facts, cities=(("Testville", "TSTA"),)):
    fact_df = spark.createDataFrame(facts, "fait_id long, ville_id long, date_id long, heure_id long, "
                                           "aqi smallint, pm2_5 double, pm10 double")
    for p in ["co", "no", "no2", "o3", "so2", "nh3"]:
        fact_df = fact_df.withColumn(p, F.lit(1.0))
    ville = spark.createDataFrame([(i + 1, v, a, "FR", 0.0, 0.0) for i, (v, a) in enumerate(cities)],
                                  "ville_id long, ville string, abbr string, pays string, latitude double, "
                                  "longitude double")
    days = spark.createDataFrame([(i, date(2026, 1, i)) for i in range(1, 29)], "date_id long, date_utc date")
    hours = spark.createDataFrame([(i, f"{i:02d}:00", "nuit") for i in range(24)],
                                  "heure_id long, heure_utc string, periode_journee string")
    return rp.Star.of(fact_df, ville, days, hours)


def test_worst_days_threshold_rounding_and_ties(spark):
    facts, fid = [], 0
    # day 1 mean 2.96 (excluded), day 2 mean 3.0, day 3 mean 3.25 (shown 3.3)
    for day, aqis in [(1, [3] * 24 + [2]), (2, [3, 3]), (3, [3, 3, 4, 3])]:
        for h, a in enumerate(aqis):
            fid += 1
            facts.append((fid, 1, day, h % 24 if day != 1 else h % 24, a, 1.0, 2.0))
    out = rp.worst_days(_star(spark, facts)).collect()
    assert [(r["date_utc"].day, r["aqi_moyen"]) for r in out] == [(3, 3.3), (2, 3.0)]


def test_constant_series_and_single_pair_have_no_correlation(spark):
    facts = [(1, 1, 1, 1, 2, 5.0, 1.0), (2, 1, 1, 2, 2, 5.0, 2.0), (3, 2, 1, 1, 2, 3.0, 4.0)]
    star = _star(spark, facts, cities=(("Testville", "TSTA"), ("Otherville", "TSTB")))
    assert {r["ville"]: r["corr_pm"] for r in rp.pm_correlation(star).collect()} == \
        {"Testville": None, "Otherville": None}


def test_fingerprint_ignores_order_and_sees_changes(spark):
    rows = [("raw/TSTA/a.json", body([entry(T0 + 3600 * i, aqi=1 + i % 5) for i in range(30)]), LATER, 1)]
    clean = clean_of(spark, rows)
    a = table_fingerprint(clean).first()
    b = table_fingerprint(clean.repartition(7).orderBy(F.rand(3))).first()
    changed = table_fingerprint(clean.withColumn("pm10", F.when(F.col("aqi") == 3, 0.0)
                                                 .otherwise(F.col("pm10")))).first()
    nulled = table_fingerprint(clean.withColumn("no", F.when(F.col("aqi") == 2, None)
                                                .otherwise(F.col("no")))).first()
    assert a == b and a["n_rows"] == 30
    assert len({a["digest"], changed["digest"], nulled["digest"]}) == 3


def test_strict_load_fails_before_writing_on_repeated_keys(spark, work):
    from brume.jobs.load import StrictLoadConflict, load_strict

    rows = [("raw/TSTA/a.json", body([entry(T0), entry(T0 + 3600)]), LATER, 1)]
    clean = clean_of(spark, rows)
    wh = Warehouse(spark, f"{work}/wh")
    assert load_strict(spark, clean, wh, f"{work}/s1").inserted == 2
    try:
        load_strict(spark, clean, wh, f"{work}/s2")
        raise AssertionError("a repeated batch must fail")
    except StrictLoadConflict as conflict:
        assert conflict.n == 2
        assert {r["in_store"] for r in conflict.conflicts.collect()} == {True}
    assert wh.table("fait_qualite_air").count() == 2
