"""Batch reports on chat messages, logs and count tables, written as DataFrame transformations."""
