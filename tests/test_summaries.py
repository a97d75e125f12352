"""Episodes, reports as one table, and rebuild previews on small warehouses with hand-set values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from brume.operators.episodes import bad_air_episodes
from brume.operators.rebuild_preview import rebuild_preview
from brume.operators.reports import Star, all_reports, warehouse_reports
from brume.schemas import CLEAN, DIM_DATE, DIM_HEURE, DIM_VILLE, FAIT, POLLUTANTS

from support import data_dir

NO_VALUES = (None,) * len(POLLUTANTS)


@pytest.fixture(scope="module")
def star(spark):
    """One city over the turn of a year; ids run against time."""
    days = [(9, date(2024, 12, 31)), (5, date(2025, 1, 1))]
    times = {"00:00": 40, "00:59": 30, "01:00": 25, "02:01": 20, "23:00": 10}
    readings = [(9, "02:01", 4), (9, "23:00", 3), (5, "00:00", 5), (5, "00:59", 2), (5, "01:00", 3), (5, "02:01", 3)]
    return Star(
        spark.createDataFrame([(i, 1, d, times[t], aqi, *NO_VALUES) for i, (d, t, aqi) in enumerate(readings)], FAIT),
        spark.createDataFrame([(1, "Testville", "TSTA", "FR", 1.0, 2.0)], DIM_VILLE),
        spark.createDataFrame([(i, d, d.day, d.month, 1 + d.month // 4, d.year, d.weekday(), "jour", "mois") for i, d in days], DIM_DATE),
        spark.createDataFrame([(i, t, int(t[:2]), int(t[3:]), "nuit") for t, i in times.items()], DIM_HEURE))


def test_episodes_cross_the_year_and_end_at_gaps(star):
    got = bad_air_episodes(star).orderBy("start_utc").select("start_utc", "end_utc", "n_readings", "aqi_max", "aqi_mean", "pm2_5_max").collect()
    assert [tuple(r) for r in got] == [
        (datetime(2024, 12, 31, 2, 1), datetime(2024, 12, 31, 2, 1), 1, 4, 4.0, None),
        (datetime(2024, 12, 31, 23), datetime(2025, 1, 1), 2, 5, 4.0, None),
        (datetime(2025, 1, 1, 1), datetime(2025, 1, 1, 1), 1, 3, 3.0, None),
        (datetime(2025, 1, 1, 2, 1), datetime(2025, 1, 1, 2, 1), 1, 3, 3.0, None)]


def test_report_lines_give_back_every_report(star):
    lines = warehouse_reports(star).collect()
    for name, report in all_reports(star).items():
        want = [{c: v if v is None or isinstance(v, str) else str(v) if isinstance(v, date) else float(v) for c, v in r.asDict().items()}
                for r in report.collect()]
        got = [{} for _ in want]
        for r in lines:
            if r["report"] == name:
                got[r["line"] - 1][r["field"]] = r["number"] if r["text"] is None else r["text"]
        assert got == want, name


def test_sums_stored_once_give_the_same_reports(spark, star, tmp_path):
    """On stored facts too; all reports together read the facts twice, once of it for the sums."""
    folder = data_dir("sf0.001")
    stored = Star(*[spark.read.parquet(f"{folder}/{n}.parquet") for n in ("fait_qualite_air", "dim_ville", "dim_date", "dim_heure")])
    for i, one in enumerate((star, stored)):
        condensed = one.condensed(f"{tmp_path}/{i}")
        for (name, a), b in zip(all_reports(one).items(), all_reports(condensed).values()):
            assert a.dtypes == b.dtypes and a.collect() == b.collect(), name
    plan = warehouse_reports(condensed)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "fait_id" in line for line in plan.splitlines()) == 1
    latest = all_reports(stored)["latest_readings"]._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in latest


def test_reports_have_hand_set_values(spark):
    """Two cities, two days; values made up so that each report can be worked out by hand."""
    rows = [(1, 1, 1, 1, 2, 10.0, 20.0), (2, 1, 1, 2, 3, 20.0, 40.0), (3, 1, 2, 1, 5, 30.0, 60.0), (4, 2, 1, 2, 4, 7.25, None), (5, 2, 2, 2, 3, 7.26, 3.0)]
    blank = dict.fromkeys(POLLUTANTS)
    facts = [(i, v, d, h, aqi, *{**blank, "pm2_5": a, "pm10": b}.values()) for i, v, d, h, aqi, a, b in rows]
    own = Star(spark.createDataFrame(facts, FAIT), spark.createDataFrame([(1, "Aville", "TSTA", "FR", 1.0, 2.0), (2, "Bville", "TSTB", "BE", 1.0, 2.0)], DIM_VILLE),
               spark.createDataFrame([(i, date(2026, 1, i), i, 1, 1, 2026, i + 2, "jour", "janvier") for i in (1, 2)], DIM_DATE),
               spark.createDataFrame([(1, "06:00", 6, 0, "matin"), (2, "23:00", 23, 0, "soiree")], DIM_HEURE))
    got = {name: [tuple(r) for r in report.collect()] for name, report in all_reports(own).items()}
    one, two = date(2026, 1, 1), date(2026, 1, 2)
    assert got["total_readings"] == [(5,)] and got["date_coverage"] == [(one, two)]
    assert got["readings_per_city"] == [("Aville", "TSTA", 3), ("Bville", "TSTB", 2)]
    assert got["latest_readings"] == [("Aville", "TSTA", two, "06:00", 5, 30.0, 60.0, None, None), ("Bville", "TSTB", two, "23:00", 3, 7.26, 3.0, None, None)]
    at = 2 + POLLUTANTS.index("pm2_5")
    assert [r[at] for r in got["pollutant_means"]] == [20.0, 7.26] and all(x is None for x in got["pollutant_means"][0][2:at])
    assert got["aqi_distribution"] == [("Aville", "TSTA", 2, 1), ("Aville", "TSTA", 3, 1), ("Aville", "TSTA", 5, 1), ("Bville", "TSTB", 3, 1), ("Bville", "TSTB", 4, 1)]
    assert got["worst_days"] == [("Aville", two, 5.0), ("Bville", one, 4.0), ("Bville", two, 3.0)]
    assert got["aqi_by_day_period"] == [("matin", 2, 3.5), ("soiree", 3, 3.33)]
    assert got["pm_correlation"] == [("Aville", 1.0), ("Bville", None)]


def test_reports_without_facts_keep_their_single_lines(star):
    none = Star(star.facts.where("false"), star.dim_ville, star.dim_date, star.dim_heure)
    got = {(r["report"], r["field"], r["number"], r["text"]) for r in warehouse_reports(none).collect()}
    assert got == {("total_readings", "total", 0.0, None), ("date_coverage", "min_date", None, None), ("date_coverage", "max_date", None, None)}


def test_rebuild_preview_counts_each_kind_of_change(spark, star):
    row = lambda moment, aqi: ("Testville", "TSTA", "FR", 1.0, 2.0, moment, moment.date(), f"{moment:%H:%M}", aqi, *NO_VALUES)
    clean = spark.createDataFrame([row(datetime(2025, 1, 1), 5), row(datetime(2025, 1, 1, 1), 4), row(datetime(2025, 1, 1, 7), 1),
                                   row(datetime(2025, 1, 1, 7, 0, 9), 2)], CLEAN)
    preview = lambda rows: {str(r["date_utc"]): tuple(r)[2:] for r in rebuild_preview(rows, star).collect()}
    assert preview(clean) == {"2024-12-31": (2, 0, 0, 0, 2, 0), "2025-01-01": (4, 3, 1, 1, 2, 1)}
    assert preview(clean.where(F.lit(False))) == {"2024-12-31": (2, 2, 2, 0, 0, 0), "2025-01-01": (4, 4, 4, 0, 0, 0)}
