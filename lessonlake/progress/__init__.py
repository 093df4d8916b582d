"""Learner progress: activity scoring, reporting and completion prediction."""
