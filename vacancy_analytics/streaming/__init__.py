"""Structured Streaming jobs: pages per hour, live disclosure report, continuous loading."""
