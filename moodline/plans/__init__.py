"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir`` and read
it back. Each ``*_sql`` module holds the DuckDB reference SQL for the matching query module; the
tests compare their results.
"""
