"""Structured Streaming jobs over arriving producer batches."""
