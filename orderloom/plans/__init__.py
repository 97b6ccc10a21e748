"""Batch jobs, grouped by domain.

Each module implements its logic as functions over DataFrames and tables. An accompanying
``(spark, data_dir)`` entry point runs the job on a directory of stored datasets.
"""
