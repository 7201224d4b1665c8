"""Structured Streaming jobs that keep roster outputs current as exports land."""
