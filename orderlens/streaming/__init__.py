"""Structured Streaming jobs over arriving order, item, payment and landing files."""
