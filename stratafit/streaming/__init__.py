"""Structured Streaming jobs that keep tables and models up to date as ratings arrive."""
