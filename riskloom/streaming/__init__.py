"""Structured Streaming jobs that keep per-key features current."""
