"""Structured Streaming jobs and how they are run."""
