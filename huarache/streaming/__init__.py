"""Structured Streaming jobs: the restock stream and the ticket ingest."""
