"""Structured Streaming jobs that ingest topics and keep live tables up to date."""
