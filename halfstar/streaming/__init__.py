"""Structured Streaming jobs that incrementally update tables as rating lines and events arrive."""
