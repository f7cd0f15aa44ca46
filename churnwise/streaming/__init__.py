"""Structured Streaming jobs over arriving events and scoring requests."""
