"""Warehouse pipelines as restartable Structured Streaming jobs that never drop late data."""
