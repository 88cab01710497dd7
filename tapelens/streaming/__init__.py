"""Structured Streaming jobs: closed bars, alerts, rates and feed status."""
