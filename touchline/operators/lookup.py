"""Many-to-one joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prevent_broadcast(lookup_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a lookup table that grows with the data is not broadcast.

    Spark estimates a stored table's size from its compressed files. A few megabytes of IDs and
    labels can be millions of rows, which the driver would have to decompress and hash for every join.
    """
    return lookup_df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Add the non-key columns of `lookup_df`, which must have one row per key, to `df`.

    `on` lists join keys that both sides share, or maps each key column of `lookup_df` to an
    expression over `df`. A null key matches nothing unless `match_nulls` is set.

    No join hint is set: Spark broadcasts `lookup_df` when its size allows, and otherwise splits
    skewed partitions. Skew handling requires both sides to be read directly from a shuffle, which
    is not the case for a plain equi-join when `lookup_df` was just grouped by the same key.
    The null-safe comparison hashes differently, so the join always gets its own shuffles.
    """
    join_keys = (
        dict(on) if isinstance(on, Mapping) else {column: column for column in on}
    )
    key_aliases = {column: f"_lookup_{column}" for column in join_keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in join_keys)
        )
    condition = " AND ".join(
        f"({expr}) <=> {key_aliases[column]}" for column, expr in join_keys.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())
