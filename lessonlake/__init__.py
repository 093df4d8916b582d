"""Apache Spark data jobs for a platform that teaches layered SQL modelling."""

__version__ = "0.1.0"
