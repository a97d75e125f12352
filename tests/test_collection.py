"""Plans, fetching, landing, per-city export and the streaming laws.

Locations, responses and file names here are made up for the tests; the
transports below stand in for the API.
"""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brume.jobs.clean import build_clean
from brume.plans.gaps import gap_requests
from brume.schemas import SITES
from brume.sinks.csv import export_by_city, read_clean_csv_text, typed_clean
from brume.streaming import request_stream as rs
from brume.operators.requests import run_summary

from test_cleaning import LATER, T0, body, entry, landings


@pytest.fixture
def sites(spark):
    return spark.createDataFrame([("TSTA", "Testville", "FR", 45.5, 4.25),
                                  ("TSTB", "Autreville", "BE", 50.0, 4.0)], SITES)


class FlakyTransport:
    """Fails the first ``fail`` calls per request, then answers with a tiny body."""

    def __init__(self, fail):
        self.fail = fail

    def __call__(self, request, timeout):
        if request["attempt"] <= self.fail.get(request["abbr"], 0):
            return 503, ""
        return 200, json.dumps({"coord": {"lon": 1.0, "lat": 2.0}, "list": [entry(T0)]})


def test_export_by_city_drops_names_outside_the_catalog(spark, sites, work):
    rows = [("raw/TSTA/a.json", body([entry(T0)]), LATER, 1),
            ("raw/TSTB/b.json", body([entry(T0)], meta={"ville": "Autreville-Centre", "abbr": "TSTB"}),
             LATER, 2)]
    build = build_clean(spark, landings(spark, rows), f"{work}/c", export_csv=False)
    manifest = export_by_city(build.clean(), sites, f"{work}/out").collect()
    assert [(r["file_name"], r["n_rows"]) for r in manifest] == [("testville_qa.csv", 1)]


def _split(spark, rows, folder, pieces):
    for i, chunk in enumerate(pieces):
        landings(spark, [rows[j] for j in chunk]).coalesce(1).write.mode("append").parquet(folder)


def test_csv_keeps_line_breaks_and_empty_names(spark, work):
    rows = [("raw/TSTA/a.json", body([entry(T0)], meta={"ville": "Two\nlines", "abbr": "TSTA"}), LATER, 1),
            ("raw/TSTB/b.json", body([entry(T0)], meta={"ville": "", "abbr": "TSTB"}), LATER, 2)]
    build = build_clean(spark, landings(spark, rows), f"{work}/c")
    typed, errors = typed_clean(read_clean_csv_text(spark, build.csv_path))
    assert sorted(typed.collect(), key=str) == sorted(build.clean().collect(), key=str) and errors.isEmpty()


def test_request_stream_matches_batch_summary(spark, work):
    # A made-up request log: two runs, one repeated line, one failed and one skipped request.
    t = datetime(2026, 8, 1, 6)
    lines = [(1, 10, "hourly", "TSTA", "a.json", t, t, 1, "http_error", 503, t, 10),
             (2, 10, "hourly", "TSTA", "a.json", t, t, 2, "ok", 200, t, 10),
             (2, 10, "hourly", "TSTA", "a.json", t, t, 2, "ok", 200, t, 10),
             (3, 10, "hourly", "TSTB", "b.json", t, t, 1, "timeout", None, t, None),
             (4, 11, "backfill", "TSTA", "h.json", t, t, 0, "skipped", None, t, None)]
    from brume.schemas import FETCH_ATTEMPTS
    df = spark.createDataFrame(lines, FETCH_ATTEMPTS)
    folder = f"{work}/log"
    for i in range(len(lines)):
        df.where(F.col("attempt_id") == lines[i][0]).dropDuplicates().coalesce(1).write.mode("append") \
            .parquet(folder)
    state = rs.RequestState(spark, f"{work}/state")
    for _ in range(2):
        rs.start_request_stream(rs.request_log_stream(spark, folder, files_per_batch=1), state,
                                f"{work}/ckpt").awaitTermination()
    assert sorted(state.summary().collect()) == sorted(run_summary(df).collect())


class RecordingTransport:
    """Answers after ``delay`` seconds; locations in ``fail`` fail that often first."""

    def __init__(self, fail, delay=0.0):
        self.fail, self.delay = fail, delay

    def __call__(self, request, timeout):
        time.sleep(self.delay)
        if request["attempt"] <= self.fail.get(request["abbr"], 0):
            raise ConnectionError("made up for the test")
        return 200, '{"list": []}'


def _calls(responses):
    return sorted((c.started_at.timestamp(), r.abbr, c.attempt) for r in responses.collect() for c in r.attempt_log)


class HistoryTransport:
    """A reading for each even hour of the range, made up; nothing for the second location."""

    def __call__(self, request, timeout):
        hours = range(request["start_epoch"] // 3600, request["end_epoch"] // 3600 + 1)
        found = [entry(h * 3600 + 60) for h in hours if h % 2 == 0 and request["abbr"] != "TSTB"]
        return (200, json.dumps({"list": found})) if found else (404, "")
