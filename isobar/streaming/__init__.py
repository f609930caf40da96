"""Structured Streaming jobs: continuous response ingest and a live current-conditions view."""
