"""Structured Streaming jobs that incrementally update tables, scores and models as files arrive."""
