"""Declared input schemas, file formats and storage for published tables."""
