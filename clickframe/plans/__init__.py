"""Whole jobs: encoder fit and build, and the named queries over sample tables.

Each query function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.
"""
