"""Structured Streaming jobs that incrementally update layers and tables as events arrive."""
