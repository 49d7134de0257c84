"""Batch jobs: each reads its input, runs several operators and writes the results to a given location."""
