"""Shelfmate: item-to-item book recommendations from reader behavior, on Apache Spark."""

__version__ = "0.1.0"
