"""Structured Streaming jobs: incremental outcomes, counts and record refreshes."""
