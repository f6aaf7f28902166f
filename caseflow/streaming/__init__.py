"""Structured Streaming jobs: the region job, the supply job and their helpers."""
