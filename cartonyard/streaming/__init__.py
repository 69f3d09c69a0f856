"""Structured Streaming jobs over scans and landed files."""
