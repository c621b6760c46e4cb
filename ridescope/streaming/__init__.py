"""Incremental cleaning and daily counts with Structured Streaming."""
