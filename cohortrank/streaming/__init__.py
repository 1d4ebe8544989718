"""Structured Streaming jobs over the mark-entry feed."""
