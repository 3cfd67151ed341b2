"""Structured Streaming jobs over arriving request logs and uploaded files."""
