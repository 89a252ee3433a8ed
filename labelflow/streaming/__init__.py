"""Structured Streaming jobs over arriving mail lines."""
