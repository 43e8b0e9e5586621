"""Incrementally update stored tables from new deliveries without a full rebuild."""
