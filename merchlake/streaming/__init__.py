"""Structured Streaming jobs over delivered order lines."""
