"""Structured Streaming jobs over sales files arriving in load order."""

__all__ = []
