"""Structured Streaming jobs that update tables incrementally as rows arrive."""
