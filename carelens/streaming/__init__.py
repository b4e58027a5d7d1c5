"""Incremental jobs over visit extracts that arrive as a stream of files."""
