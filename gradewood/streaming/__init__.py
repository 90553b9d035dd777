"""Structured Streaming jobs that process each row exactly once, despite late or duplicate data."""
