"""Incremental Structured Streaming jobs that process new data, stop, and resume on the next run."""
