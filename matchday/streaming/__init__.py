"""Structured Streaming jobs over the match feed."""
