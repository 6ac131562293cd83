"""Structured Streaming jobs: file ingest, live daily counts and company state."""
