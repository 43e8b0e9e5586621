"""Data quality tests, audits and monitoring for the raw feeds and their downstream tables."""
