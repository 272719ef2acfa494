"""Continuous versions of the repair and the file gate on Structured Streaming."""
