"""Structured Streaming jobs over continuously delivered review lines and model labels."""
