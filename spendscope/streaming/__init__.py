"""Structured Streaming jobs over arriving CSV drops."""
