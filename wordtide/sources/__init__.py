"""Data sources and sinks: landed tables, logs, keyed tables and scratch storage."""
