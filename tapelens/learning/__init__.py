"""Models fitted to the stored bars and reports."""
