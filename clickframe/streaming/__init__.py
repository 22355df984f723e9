"""Structured Streaming jobs: encode and score part files as they arrive."""
