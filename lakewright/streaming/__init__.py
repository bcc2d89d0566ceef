"""Structured Streaming jobs for message topics, file drops and object-store events."""
