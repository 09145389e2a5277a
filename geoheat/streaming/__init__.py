"""Structured Streaming jobs over arriving trip lines."""
