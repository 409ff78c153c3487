"""Structured Streaming jobs: topic ingest to the lake, keyed state tables and per-batch counts."""
