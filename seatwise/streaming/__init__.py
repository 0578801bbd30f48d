"""Structured Streaming versions of the ticket command replay and its live reports."""
