"""Structured Streaming jobs that keep the log and its daily totals current."""
