"""Structured Streaming versions of the ingest, silver, rollup and alert jobs."""
