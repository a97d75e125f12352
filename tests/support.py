"""Helpers shared by the tests: a local session, table folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ["raw_files", "aq_sites", "fetch_attempts", "dim_ville", "dim_date", "dim_heure",
          "fait_qualite_air"]


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. ``sf0.01``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def compare(spark_rows, duck_rows, tol: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between two results (empty when equal); columns must match by name."""
    scols, srows = spark_rows
    dcols, drows = duck_rows
    problems = []
    if list(scols) != list(dcols):
        return [f"columns differ: {scols} vs {dcols}"]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}")
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        if not all(_same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs duckdb {b}")
            if len(problems) > 5:
                break
    return problems
