"""Structured Streaming jobs over the live caption feed."""
