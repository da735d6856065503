"""Leak-free features, models and evaluation for trips, short texts and daily sales on Spark."""

__version__ = "0.1.0"
