"""Data quality and reconciliation queries."""
