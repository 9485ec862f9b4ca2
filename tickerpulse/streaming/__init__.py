"""Structured Streaming jobs: continuous ingest and live session-day counts."""
