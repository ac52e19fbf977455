"""Structured Streaming jobs over a landing directory of fetch responses."""
