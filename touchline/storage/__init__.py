"""Sinks: versioned Parquet datasets with atomic commits, and their catalog tables."""
