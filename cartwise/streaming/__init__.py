"""Structured Streaming jobs: order ingestion and running counters with resumable state."""
