"""Structured Streaming jobs that ingest from a landing directory."""
