"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames, output tables and ``StreamSettings`` and
returns the running query. The corresponding ``(spark, data_dir)`` entry point replays a stored
dataset through that job and returns its output.
"""
