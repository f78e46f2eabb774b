"""Structured Streaming ingest and incremental aggregates."""
