"""Structured Streaming jobs over landed offer files."""
