"""Spark-based monitoring for a web shop: order, click and error streams and their reports."""

__version__ = "0.1.0"
