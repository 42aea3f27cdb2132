"""Structured Streaming jobs that keep prepared tables current."""
