"""Structured Streaming jobs that tolerate out-of-order input and arbitrary batching, and never drop late data."""
