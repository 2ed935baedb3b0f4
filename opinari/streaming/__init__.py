"""Structured Streaming jobs over arriving review and snapshot files."""
