"""Structured Streaming service over arriving log files."""
