"""Structured Streaming jobs: raw topics to clean topics and tables, and the
stateful signal stream."""
