"""Streaming jobs that update stored tables incrementally as logs arrive."""
