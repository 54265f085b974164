"""Structured Streaming jobs: continuous alerts, ingest, dedupe and requests."""
