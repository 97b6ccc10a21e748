"""Fraud and error detection: double charges, order bursts and fraud rings."""
