"""Incremental versions of the ingest jobs on Structured Streaming."""
