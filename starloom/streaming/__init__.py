"""Incremental loads driven by Structured Streaming over newly arrived files."""
