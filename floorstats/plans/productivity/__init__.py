"""Queries that compute and store productivity metrics."""
