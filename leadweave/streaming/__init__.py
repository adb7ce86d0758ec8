"""Structured Streaming over the feeds. Late-arriving records are never dropped."""
