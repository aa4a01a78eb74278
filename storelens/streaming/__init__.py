"""Structured Streaming jobs: change feeds, running aggregates and continuous loads."""
