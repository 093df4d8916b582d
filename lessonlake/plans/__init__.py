"""Layered data models for the lessons, and the jobs that build them in a target schema."""
