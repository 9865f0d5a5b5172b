"""Batch jobs. Each runs eagerly, commits its results to `output` and returns the result store."""
