"""Queries on workers and their aliases."""
