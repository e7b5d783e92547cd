"""Structured Streaming jobs: event-log tail, continuous verdicts, windows and sessions."""
