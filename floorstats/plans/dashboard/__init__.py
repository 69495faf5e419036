"""Dashboard and reporting queries."""
