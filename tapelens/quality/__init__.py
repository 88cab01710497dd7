"""Data quality checks for stored and incoming data."""
