"""Structured Streaming jobs: archive, alerting, notification and live statistics."""
