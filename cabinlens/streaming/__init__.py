"""Structured Streaming jobs over landing survey responses."""
