"""Structured Streaming jobs: incremental loads, change consumers and message parsing."""
