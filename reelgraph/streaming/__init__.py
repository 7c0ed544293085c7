"""Structured Streaming versions of the user-state jobs."""
