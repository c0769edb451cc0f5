"""Structured Streaming jobs. Each can be stopped at any point and resumes from its checkpoint."""
