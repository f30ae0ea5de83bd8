"""Structured Streaming queries for the serving path."""
