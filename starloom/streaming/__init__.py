"""Incremental landing and cleaning with Structured Streaming."""
