"""Empty landings, complete JSON bodies, and correlation of constant series."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brume import runs
from brume.operators import reports
from brume.operators.readings import classify_entries, readings
from brume.sources.landings import current_parsed, parse_landings
from support import TABLES, data_dir

LANDING = "file_id long, path string, body string, landed_at timestamp"


# Made-up landings: none, only damaged ones, and readings without an AQI.
LANDINGS = {
    "none": [],
    "damaged": ["", "{", '{"list": []}', '{"list": [{"dt": 5}]} {', '{"list": [{"main": {"aqi": 2}}], "_meta": {"abbr": "TSTA"}}'],
    "without AQI": ['{"list": [{"dt": 1785564000, "components": {"co": 1.5}}], "_meta": {"abbr": "TSTA", "ville": "Testville", "pays": "FR", "lat": 1.5, "lon": 2}}'],
}


@pytest.fixture(scope="module", params=LANDINGS)
def folder(spark, tmp_path_factory, request):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        if name != "raw_files":
            spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    rows = [(i, f"raw/TSTA/{i}.json", text, datetime(2026, 8, 2)) for i, text in enumerate(LANDINGS[request.param])]
    spark.createDataFrame(rows, LANDING).write.parquet(f"{out}/raw_files.parquet")
    return request.param, out


def test_every_job_over_landings_runs_without_usable_readings(spark, folder):
    kind, path = folder
    n_clean = int(kind == "without AQI")
    n_facts = spark.read.parquet(f"{path}/fait_qualite_air.parquet").count()
    expected = {
        runs.scan_raw: len(LANDINGS[kind]), runs.flatten_readings: n_clean, runs.build_clean: n_clean, runs.clean_csv_roundtrip: n_clean,
        runs.revision_audit: 0, runs.approx_readings_per_city: n_clean, runs.catalog_mismatch: n_clean, runs.minute_duplicates: 0,
        runs.export_by_city: 0, runs.build_dim_city: n_clean, runs.build_dim_date: n_clean, runs.build_dim_time: n_clean,
        runs.extend_dim_ville: n_clean, runs.extend_dim_date: n_clean, runs.extend_dim_time: 0, runs.resolve_fact_keys: 0,
        runs.append_new_facts: 0, runs.append_strict: 0, runs.load_warehouse: n_facts, runs.rebuild_warehouse: 0, runs.worst_days_from_raw: 0,
    }
    assert {query.__name__: query(spark, path).count() for query in expected} == {query.__name__: n for query, n in expected.items()}
    assert runs.table_fingerprint(spark, path).first().n_rows == n_clean
    assert runs.sync_if_changed(spark, path).first().facts_inserted == 0
    lost = {r.lost for r in runs.rebuild_preview(spark, path).agg(F.sum("lost").alias("lost")).collect()}
    assert lost == {n_facts if n_clean else 0}
    assert runs.gap_requests(spark, path).count() > 0


def test_a_body_is_one_object_and_nothing_else(spark):
    # Bodies damaged on purpose.
    whole = ['{"list": []}', ' {"list": [], "x": "]}"}\n', "{}"]
    broken = ["", "{", '{"list": []} junk', '{"list": []} {"list": []}', '{"list": []}, {}', '{"list": []}]', '{"list": []}] x', '{"list": []}],[1', '{"list": []}]}', '[{"list": []}]']
    rows = spark.createDataFrame([(i, "raw/X/a.json", b, None) for i, b in enumerate(whole + broken)], LANDING)
    assert [r.parsed for r in parse_landings(rows).orderBy("file_id").collect()] == [True] * len(whole) + [False] * len(broken)


def test_whole_numbers_may_be_written_as_decimals(spark):
    # A made-up response.
    body = '{"list": [{"dt": 1785564000.0, "main": {"aqi": 3.0}}, {"dt": 1785564000, "main": {"aqi": 3}}], "_meta": {"abbr": "TSTA"}}'
    rows = spark.createDataFrame([(1, "raw/TSTA/a.json", body, None)], LANDING)
    got = readings(classify_entries(current_parsed(rows))).select("timestamp_utc", "aqi").collect()
    assert [tuple(r) for r in got] == [(datetime(2026, 8, 1, 6), 3)] * 2


def test_constant_series_have_no_correlation(spark):
    facts = spark.range(30 * 40 * 49, numPartitions=40).selectExpr(
        "id % 30 as ville_id", "0.13D + 0.37D * (id % 30) as pm2_5", "cast(id % 7 as double) as pm10")
    cities = spark.range(30).selectExpr("id as ville_id", "cast(id as string) as ville")
    got = reports.pm_correlation(reports.Star.of(facts, cities, cities, cities)).collect()
    assert len(got) == 30 and all(r.corr_pm is None for r in got)
