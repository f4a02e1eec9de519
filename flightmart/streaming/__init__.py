"""Structured Streaming jobs: continuous staging of arriving flight files."""
