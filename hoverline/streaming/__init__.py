"""Structured Streaming forms of the jobs, sharing the batch operators."""
