"""Sales analysis on top of the lessons' staging models."""
