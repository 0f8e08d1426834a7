"""Queries over the input tables, and the DataFrame transformations used by queries and jobs.

A function that takes ``(spark, data_dir)`` is a complete query over the tables in that directory.
"""
