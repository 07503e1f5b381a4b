"""Structured Streaming jobs over arriving review lines."""
