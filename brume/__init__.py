"""brume: air-quality time series on Spark.

Raw API landings are flattened and deduplicated into a clean readings table,
loaded incrementally into a star schema, exported as CSV, and summarised by a
set of reports. Every step is a DataFrame transformation; the jobs in
:mod:`brume.runs` tie them to folders of Parquet tables.
"""

from brume.session import build_session, ensure_utc, scratch_dir

__all__ = ["build_session", "ensure_utc", "scratch_dir"]
