"""Streaming versions of the curation, scoring and evaluation jobs."""
