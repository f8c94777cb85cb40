"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from touchline.operators.sieve import find_duplicate_keys, split_by_bloom_filter


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark applies a `row_number = 1` filter both before and after the shuffle, so a hot key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `newest_by` values per key, treating nulls as oldest."""
    return first_per_key(rows, keys, [desc(column) for column in newest_by])


def latest_in_place(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimized for stored, wide rows with mostly unique keys.

    Keys are counted first, and full rows are shuffled only for potentially duplicated keys.
    """
    unique_df, possible_duplicates_df = split_by_bloom_filter(
        rows, find_duplicate_keys(rows, keys)
    )
    return unique_df.unionByName(
        latest_per_key(possible_duplicates_df, keys, newest_by)
    )
