"""Queries on tweets and their sentiment."""
