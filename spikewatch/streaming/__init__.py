"""Structured Streaming outputs. Each ``start_*`` function returns its running query."""
