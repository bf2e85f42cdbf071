"""Structured Streaming building blocks. Every stream can be stopped and resumed without data loss or duplicates."""
