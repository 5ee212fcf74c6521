"""Reusable transformations for counting, ranking, ordered windows, skew handling and graphs."""
