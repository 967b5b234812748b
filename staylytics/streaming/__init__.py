"""Structured Streaming jobs over the landing stream of stay versions and feed files."""
