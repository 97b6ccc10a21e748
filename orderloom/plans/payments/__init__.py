"""Maintenance and reporting jobs for the payment tables."""
