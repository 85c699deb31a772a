"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the output
path, call the underlying job in :mod:`clickstat.jobs` or :mod:`clickstat.streaming` directly. The
``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
