"""Structured Streaming jobs: the change feed and incremental dump ingest."""
