"""Structured Streaming jobs, each of which stops and resumes from its own checkpoint."""
