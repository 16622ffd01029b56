"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. A job that writes tables also takes
``output``, the output directory. Each job module has a matching ``*_sql`` module with equivalent
DuckDB reference queries, and the tests compare their results.
"""
