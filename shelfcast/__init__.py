"""Retail demand planning and stock replenishment on Spark."""

__version__ = "0.1.0"
