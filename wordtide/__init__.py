"""Batch and streaming word counts and word clouds for chat messages, built on Spark."""

__version__ = "0.1.0"
