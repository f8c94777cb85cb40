"""Predefined queries. Each takes a SparkSession and a source directory, and returns a DataFrame.

Queries that publish tables use a scratch run with its own schema and a new root in the cluster's
shared directory. The `sql` directory contains equivalent DuckDB queries for testing.
"""
