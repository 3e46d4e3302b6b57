"""Structured Streaming jobs that keep the tables up to date as records arrive."""
