"""Structured Streaming jobs over the price and area message feeds."""
