"""Structured Streaming jobs over the extract catalog."""
