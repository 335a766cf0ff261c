"""Structured Streaming jobs: land arriving catalog and image files."""
