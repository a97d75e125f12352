"""Structured Streaming jobs: keep the clean table, per-city counts, the warehouse and
run summaries current as landings and request-log lines arrive."""
