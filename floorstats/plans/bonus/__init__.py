"""Queries for bonus pools, staff, rankings and payouts."""
