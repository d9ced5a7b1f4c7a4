"""Incremental versions of the directory jobs, as Structured Streaming queries."""
