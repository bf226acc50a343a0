"""Structured Streaming jobs over arriving responses and page downloads."""
