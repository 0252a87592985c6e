"""Structured Streaming jobs over heartbeat files."""
