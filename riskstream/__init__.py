"""Publish, audit, score and incrementally learn from credit applications on Spark."""

__version__ = "0.1.0"
