"""Spark jobs that collect, store and analyse American football results."""

__version__ = "0.1.0"
