"""Data quality checks, schema audits and profiling."""
