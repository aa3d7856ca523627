"""Structured Streaming jobs over the order-side feeds, replayed in arrival order."""
