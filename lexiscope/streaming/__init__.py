"""Structured Streaming jobs that keep the project's tables current as rows arrive."""
