"""Structured Streaming jobs over arriving sales rows."""

__all__ = []
