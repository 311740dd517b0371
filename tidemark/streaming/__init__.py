"""Structured Streaming jobs: staged-file ingestion, notification handling, streaming clean."""
