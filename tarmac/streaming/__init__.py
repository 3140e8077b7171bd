"""Structured Streaming jobs over landed flight-line files."""

__all__ = [
]
