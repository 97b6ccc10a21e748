"""Market basket analysis: item affinity and pricing."""
