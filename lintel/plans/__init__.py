"""Batch jobs.

Each module provides reusable functions over DataFrames and stored tables, followed by predefined queries with the
signature ``query(spark, data_dir)`` that run them on the input tables in a directory.
"""
