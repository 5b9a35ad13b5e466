"""Structured Streaming jobs over the vendor landing feed."""
