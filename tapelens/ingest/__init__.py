"""Ingest quote service polls into Bronze quotes and Silver one-minute bars."""
