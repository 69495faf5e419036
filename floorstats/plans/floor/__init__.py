"""Queries for warehouse floor activity derived from scans."""
