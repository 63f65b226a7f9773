"""Readers: stored tables, broker topics (Kafka or file topics) and vendor frames."""
