"""Structured Streaming jobs over the order-line feed and the assistant question log."""
