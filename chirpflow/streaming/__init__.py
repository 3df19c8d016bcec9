"""Structured Streaming jobs: ingest, live results, archive watching, dashboard refresh."""
