"""Structured Streaming workers that answer prediction requests."""
