"""Batch order pipeline: decode, enrich, load, backfill, redrive and publish."""
