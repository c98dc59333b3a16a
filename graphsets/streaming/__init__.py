"""Structured Streaming jobs over the edge and basket feeds."""
