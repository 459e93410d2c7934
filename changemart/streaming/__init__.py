"""Structured Streaming jobs: Bronze ingest, heartbeats and five-minute window metrics."""
