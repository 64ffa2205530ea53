"""Structured Streaming jobs: topic and landing ingest, live dashboard tables."""
