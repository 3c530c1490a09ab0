"""Structured Streaming jobs: ingest, hourly bundles, dashboards and alerts."""
