"""Structured Streaming queries that incrementally update tables from the input feeds."""
