"""Structured Streaming jobs over the landed document and discovery tables."""
