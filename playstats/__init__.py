"""Batch and streaming analytics for music play events, on Apache Spark."""

__version__ = "0.2.0"
