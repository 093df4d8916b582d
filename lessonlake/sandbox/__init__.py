"""Learner sandboxes for editing models, running them and querying the results in per-learner schemas."""
