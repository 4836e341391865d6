"""Structured Streaming jobs: incremental file ingest and keyed running state."""
