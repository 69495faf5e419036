"""Queries for scanner data ingestion."""
