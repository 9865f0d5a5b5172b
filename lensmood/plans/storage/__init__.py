"""Queries on buckets, their listings and their upload notifications."""
