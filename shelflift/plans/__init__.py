"""The model dependency graph, and the jobs that build and publish the models."""
