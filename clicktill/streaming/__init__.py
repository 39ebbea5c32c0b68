"""Structured Streaming jobs that consume feeds from their landing folders."""
