"""Ingest delivered CSV files into stored tables."""
