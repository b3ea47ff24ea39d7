"""Structured Streaming jobs over the listings topic."""
