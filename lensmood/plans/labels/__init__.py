"""Queries on image labels."""
