"""Structured Streaming jobs that keep spend, checks and decisions current."""
