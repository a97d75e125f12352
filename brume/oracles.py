"""Reference SQL of the queries, gathered from the modules that define them.

Each statement is plain SQL (DuckDB dialect) over tables registered under
their own names (``raw_files``, ``aq_sites``, ``fetch_attempts``,
``dim_ville``, ``dim_date``, ``dim_heure``, ``fait_qualite_air``) and states
what the query of the same name returns; the tests run it and compare.
Queries whose result is an estimate, a digest or a side effect have none.
"""

from __future__ import annotations

from brume.operators import (calendar_summary, catalog, dimensions, episodes, facts, readings, rebuild_preview, reports,
                             requests)
from brume.plans import gaps
from brume.sinks import csv

ORACLE_SQL: dict[str, str] = {
    "scan_raw": readings.SCAN_RAW_SQL,
    "reject_unusable": readings.REJECT_UNUSABLE_SQL,
    "flatten_readings": readings.FLATTEN_READINGS_SQL,
    "build_clean": readings.BUILD_CLEAN_SQL,
    "clean_csv_roundtrip": csv.CLEAN_CSV_ROUNDTRIP_SQL,
    "revision_audit": readings.REVISION_AUDIT_SQL,
    "catalog_mismatch": catalog.CATALOG_MISMATCH_SQL,
    "minute_duplicates": readings.MINUTE_DUPLICATES_SQL,
    "export_by_city": csv.EXPORT_BY_CITY_SQL,
    "build_dim_city": dimensions.BUILD_DIM_CITY_SQL,
    "build_dim_date": dimensions.BUILD_DIM_DATE_SQL,
    "build_dim_time": dimensions.BUILD_DIM_TIME_SQL,
    "extend_dim_ville": dimensions.EXTEND_DIM_VILLE_SQL,
    "extend_dim_date": dimensions.EXTEND_DIM_DATE_SQL,
    "extend_dim_time": dimensions.EXTEND_DIM_TIME_SQL,
    "resolve_fact_keys": facts.RESOLVE_FACT_KEYS_SQL,
    "append_new_facts": facts.APPEND_NEW_FACTS_SQL,
    "append_strict": facts.APPEND_STRICT_SQL,
    "load_warehouse": facts.LOAD_WAREHOUSE_SQL,
    "rebuild_warehouse": facts.REBUILD_WAREHOUSE_SQL,
    "worst_days_from_raw": facts.WORST_DAYS_FROM_RAW_SQL,
    "check_constraints": facts.CHECK_CONSTRAINTS_SQL,
    "full_view": facts.FULL_VIEW_SQL,
    "total_readings": reports.TOTAL_READINGS_SQL,
    "readings_per_city": reports.READINGS_PER_CITY_SQL,
    "date_coverage": reports.DATE_COVERAGE_SQL,
    "latest_readings": reports.LATEST_READINGS_SQL,
    "pollutant_means": reports.POLLUTANT_MEANS_SQL,
    "aqi_distribution": reports.AQI_DISTRIBUTION_SQL,
    "worst_days": reports.WORST_DAYS_SQL,
    "aqi_by_day_period": reports.AQI_BY_DAY_PERIOD_SQL,
    "pm_correlation": reports.PM_CORRELATION_SQL,
    "latest_by_max_ids": reports.LATEST_BY_MAX_IDS_SQL,
    "bad_air_episodes": episodes.BAD_AIR_EPISODES_SQL,
    "calendar_summary": calendar_summary.CALENDAR_SUMMARY_SQL,
    "rebuild_preview": rebuild_preview.REBUILD_PREVIEW_SQL,
    "gap_requests": gaps.GAP_REQUESTS_SQL,
    "run_summary": requests.RUN_SUMMARY_SQL,
    "failed_requests": requests.FAILED_REQUESTS_SQL,
}
