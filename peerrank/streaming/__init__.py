"""Structured Streaming jobs: typed ingestion and continuously revised scores."""
