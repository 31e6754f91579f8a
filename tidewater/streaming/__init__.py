"""Structured Streaming jobs for the quote history."""
