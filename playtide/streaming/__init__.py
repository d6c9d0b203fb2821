"""Structured Streaming jobs that incrementally merge new files into stored tables."""
