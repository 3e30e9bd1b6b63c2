"""Structured Streaming loads and monitors over landed raw lines."""
