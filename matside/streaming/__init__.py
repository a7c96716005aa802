"""Structured Streaming jobs that incrementally update tables as rows, pages and files arrive."""
