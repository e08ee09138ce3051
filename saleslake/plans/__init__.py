"""Batch jobs.

Each module defines DataFrame transformations, followed by the jobs that run them on a directory of
ERP extracts. A job takes ``(spark, data_dir)`` and returns its result. The matching ``*_sql``
module provides equivalent DuckDB reference queries for the tests.
"""
