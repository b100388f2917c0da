"""Structured Streaming jobs that stage (and merge) newly arrived company files."""
