"""Structured Streaming versions of the panel and the monthly metrics."""
