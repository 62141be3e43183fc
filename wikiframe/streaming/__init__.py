"""Structured Streaming jobs over the change-event feed."""
