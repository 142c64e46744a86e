"""Structured Streaming jobs over arriving field reports and weather replies."""
