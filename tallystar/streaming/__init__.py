"""Incremental jobs built on Structured Streaming.

Each run processes the data that has landed since the previous run and then stops, so any scheduler can trigger it.
State never expires and late data is never dropped, because a correction may arrive months after the original response.
"""
