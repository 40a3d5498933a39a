"""Structured Streaming twins of the batch layer jobs."""
