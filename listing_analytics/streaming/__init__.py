"""Structured Streaming jobs over arriving listing, text and request files."""
