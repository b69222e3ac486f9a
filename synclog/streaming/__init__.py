"""Structured Streaming jobs: follow the journal, and apply file commands as they arrive."""
