"""Structured Streaming loads and running counts over arriving feed files."""
