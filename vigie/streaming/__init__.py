"""Structured Streaming jobs over post streams.

Every indicator is one function that accepts a batch or a streaming DataFrame,
so the same code serves the live job, replays and tests.
"""
