"""Monitoring of data completeness and ingestion job health."""
