"""Structured Streaming jobs over delivered extract files."""
