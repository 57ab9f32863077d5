"""Estimate question difficulty from large-scale learner interaction logs with Spark."""

__version__ = "0.1.0"
