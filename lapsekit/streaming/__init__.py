"""Structured Streaming jobs over the beacon log."""
