"""Models trained on warehouse data. They produce suggestions and scores but never modify mappings."""
