"""Structured Streaming jobs that incrementally update tables from the session and title feeds."""
