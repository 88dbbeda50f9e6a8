"""Structured Streaming jobs that keep the index and the serving table current."""
