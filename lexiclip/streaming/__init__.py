"""Structured Streaming jobs: upload intake, job state and the ingest flow."""
