"""Structured Streaming jobs: the message relay and the streaming change apply."""
