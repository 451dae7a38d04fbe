"""Structured Streaming jobs. Each can be stopped at any moment and resumes from its checkpoint."""
