"""Streaming and batch order processing and analytics on PySpark."""

__version__ = "0.2.0"
