"""Customer identity, address and retention jobs."""
