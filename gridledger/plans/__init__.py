"""End-to-end batch jobs. Each takes storage paths, runs operators and persists the result."""
