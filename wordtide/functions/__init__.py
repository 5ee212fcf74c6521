"""Column expressions for text, time and JSON."""
