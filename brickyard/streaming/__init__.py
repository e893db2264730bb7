"""Structured Streaming jobs that incrementally update tables as pages and batch files arrive."""
