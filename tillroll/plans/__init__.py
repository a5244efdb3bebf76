"""Predefined reports. Each takes ``(spark, data_dir)``, loads its inputs and returns a DataFrame.

Each ``*_sql`` module holds the equivalent DuckDB queries for its sibling module, which the tests use as a reference.
"""
