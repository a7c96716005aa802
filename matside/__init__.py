"""Matside: head-to-head match data on Spark, from captured pages to point-in-time features."""

__version__ = "0.1.0"
