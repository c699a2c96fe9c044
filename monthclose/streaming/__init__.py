"""Incremental processing of the order feed with Structured Streaming."""
