"""Structured Streaming jobs that incrementally update tables as exports arrive."""
