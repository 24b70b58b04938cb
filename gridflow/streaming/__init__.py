"""Structured Streaming flows. Each takes a stream and a warehouse and returns the running query."""
