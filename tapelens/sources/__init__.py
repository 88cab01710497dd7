"""Data sources and storage: input files, the quote topic and persisted tables."""
