"""Structured Streaming jobs that incrementally update tables, features and predictions."""
