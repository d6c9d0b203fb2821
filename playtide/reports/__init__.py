"""Analytical reports on the star schema. Results show correlation, not causation."""
