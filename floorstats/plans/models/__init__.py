"""Estimation and prediction queries."""
