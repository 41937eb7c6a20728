"""Shared column expressions. All use built-in Spark functions and none raises on invalid values."""
