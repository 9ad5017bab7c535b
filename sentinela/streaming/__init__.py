"""Structured Streaming jobs that keep the slice, counts, curve and landing current."""
