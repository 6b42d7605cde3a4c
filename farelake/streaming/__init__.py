"""Structured Streaming jobs: lake ingestion, live report, page extraction, alerts."""
