"""Structured Streaming versions of the attempt jobs."""
