"""Incremental versions of the rollups with Structured Streaming."""
