"""Queries on binary image content."""
