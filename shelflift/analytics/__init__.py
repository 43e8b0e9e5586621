"""Read-only warehouse reports on advertising, retail demand and lift."""
