"""Incremental versions of the offers ingest and the run anomaly report."""
