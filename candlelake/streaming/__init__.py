"""Streaming forms of the refresh and of the run-status fold."""
