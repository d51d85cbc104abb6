"""Structured Streaming jobs and incremental merges into keyed tables."""
