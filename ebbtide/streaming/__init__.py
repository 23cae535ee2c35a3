"""Structured Streaming jobs: live ingest, relay, stream dedup and windowed counts."""
