"""Structured Streaming jobs: running totals and merges that survive restarts."""
