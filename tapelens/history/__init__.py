"""Batch jobs over the full history: anomaly backfills, pattern analysis and robust baselines."""
