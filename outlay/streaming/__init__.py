"""Structured Streaming jobs that update stored tables from incoming files, lines and notices."""
