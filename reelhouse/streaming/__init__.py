"""Structured Streaming jobs over the arriving rating log and page captures."""
