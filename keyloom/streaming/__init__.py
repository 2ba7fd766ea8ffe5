"""Structured Streaming jobs that incrementally update counts, predictions and models."""
