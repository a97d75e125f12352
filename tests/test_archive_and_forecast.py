"""Archives of raw files, and PM2.5 forecasts, on rows made up here and on the stored landings."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from brume import runs
from brume.jobs.archive import RawArchive, archive_raw
from brume.operators import readings as rd
from brume.operators.forecast import forecast_pm25
from brume.sources.landings import current_parsed

from support import data_dir
from test_cleaning import LATER, T0, body, entry, landings


def test_a_new_landing_changes_only_its_own_archive(spark, work):
    first = [("raw/TSTA/TSTA_20260801T060000Z.json", body([entry(T0)]), datetime(2026, 8, 1), 1), ("raw/TSTA/TSTA_20260801T060000Z.json", "{", LATER, 2),
             ("raw/TSTA/TSTA_history_20260701_20260731.json", body([entry(T0 - 86400 * 9)]), LATER, 3), ("raw/tsta/x_20260801.json", "é", LATER, 4)]
    store = RawArchive(spark, f"{work}/archive")
    rows = lambda: {(r.folder, r.month): (r.n_files, r.n_older, r.n_bytes) for r in RawArchive(spark, f"{work}/archive").table("archives").collect()}
    assert archive_raw(landings(spark, first), store) == [("TSTA", "202607"), ("TSTA", "202608"), ("tsta", "202608")]
    assert rows() == {("TSTA", "202607"): (1, 0, len(first[2][1])), ("TSTA", "202608"): (1, 1, 1), ("tsta", "202608"): (1, 0, 2)}
    assert archive_raw(landings(spark, first), store) == []
    more = first + [("raw/TSTA/TSTA_20260802T060000Z.json", body([entry(T0 + 86400)]), LATER, 5)]
    assert archive_raw(landings(spark, more), store) == [("TSTA", "202608")]
    clean = lambda some: sorted(rd.clean_from_landings(current_parsed(some)).collect())
    assert clean(store.landings()) == clean(landings(spark, more)) and store.landings().count() == 4


def test_the_list_of_archives_is_one_folder(spark, work):
    files = [(f"raw/T{n}/T{n}_20260801T060000Z.json", "{}", LATER, n) for n in range(5)]
    store = RawArchive(spark, f"{work}/archive")
    for n in (4, 5):
        archive_raw(landings(spark, files[:n]), store)
        assert sum(p.table == "archives" for p in store.parts) == 1 and store.table("archives").count() == n
        assert sum(p.table == "files" for p in store.parts) == n


def test_archives_of_all_landings_add_up(spark):
    folder = data_dir("sf0.001")
    total = runs.archive_raw(spark, folder).agg(F.sum(F.col("n_files") + F.col("n_older"))).first()[0]
    assert total == spark.read.parquet(f"{folder}/raw_files.parquet").count()


def _series(spark, change=None):
    rng, rows = np.random.default_rng(1), []
    for city, level in (("A", 20.0), ("B", 60.0)):
        for h in range(24 * 60):
            at = datetime(2026, 1, 1) + timedelta(hours=h)
            value = float(level * (1 + 0.5 * np.sin(at.hour / 24 * 2 * np.pi + level)) + rng.normal(0, 2))
            rows.append((city, at, value + 100 if change and at.date() == change else value))
    rows += [("C", datetime(2026, 3, 1, 23, 30), 7.0), ("D", datetime(2026, 2, 1), None)]
    return spark.createDataFrame(rows, "abbr string, timestamp_utc timestamp, pm2_5 double").repartition(4)


def test_forecasts_use_earlier_dates_only_and_beat_the_mean(spark):
    result = {(r.abbr, r.timestamp_utc): (r.pm2_5, r.forecast) for r in forecast_pm25(_series(spark)).collect()}
    ahead = {k: v for k, v in result.items() if v[0] is None}
    assert {k[0] for k in ahead} == {"A", "B", "C"} and len(ahead) == 72 and {k[1].date() for k in ahead} == {datetime(2026, 3, 2).date()}
    assert all(f is not None and 0 <= f < 1000 for _, f in result.values())
    errors = [abs(y - f) for (city, _), (y, f) in result.items() if y is not None and city != "C"]
    assert len(errors) > 1300 and np.mean(errors) < 4
    day = datetime(2026, 2, 20).date()
    changed = {(r.abbr, r.timestamp_utc): r.forecast for r in forecast_pm25(_series(spark, change=day)).collect()}
    assert all(changed[k] == pytest.approx(f) for k, (_, f) in result.items() if k[1].date() <= day)
    assert any(abs(changed[k] - f) > 1 for k, (_, f) in result.items() if k[1].date() > day)


def test_forecasts_of_stored_readings_beat_the_mean(spark):
    clean = runs.clean_build(spark, data_dir("sf0.01"), "forecast_test").clean().where("pm2_5 is not null")
    last = clean.agg(F.max("timestamp_utc")).first()[0]
    means = clean.where(F.col("timestamp_utc") <= F.lit(last - timedelta(days=30))).groupBy("abbr").agg(F.avg("pm2_5").alias("mean"))
    tested = forecast_pm25(clean).where("pm2_5 is not null").join(means, "abbr")
    ours, plain = tested.agg(F.avg(F.abs(F.col("pm2_5") - F.col("forecast"))), F.avg(F.abs(F.col("pm2_5") - F.col("mean")))).first()
    assert ours <= 0.8 * plain


def test_no_readings_give_no_forecasts(spark):
    assert forecast_pm25(_series(spark).where("false")).count() == 0
