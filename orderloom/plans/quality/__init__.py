"""Data quality audits of the order feed and its output in the payment tables."""
