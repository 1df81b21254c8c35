"""Structured Streaming jobs that keep the result tables current."""
