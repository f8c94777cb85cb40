"""Use Bloom filters to isolate the few rows that need a shuffle, so the rest can skip it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchline.functions import identifier, named

# Each Bloom filter is broadcast as at most 2**18 64-bit words, regardless of the key count.
SLOT_BITS = 18


def split_by_bloom_filter(
    rows: DataFrame, *key_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and candidates that may be in one of the key sets.

    Each key set has a subset of the columns of `rows`, with the same types; matching is null-safe.
    The candidates include every match plus some false positives, so they need an exact check.
    The false positive rate grows beyond a few million keys, but there are no false negatives.

    Both results scan `rows`, so it should be materialized first.
    """
    joined, hit_conditions = rows, []
    for index, keys in enumerate(key_sets):
        slot, mask = _bloom_word_and_mask(keys.columns)
        slot_col = f"_sieve_slot_{index}"
        word_col = f"_sieve_word_{index}"
        bloom = keys.groupBy(*named(**{slot_col: slot})).agg(
            *named(**{word_col: f"bit_or({mask})"})
        )
        joined = joined.join(broadcast(bloom), expr(f"{slot} = {slot_col}"), "left")
        hit_conditions.append(f"({word_col} & {mask}) <=> {mask}")
    may_match = expr(" OR ".join(hit_conditions))
    columns = [identifier(name) for name in rows.columns]
    return joined.filter(~may_match).select(*columns), joined.filter(may_match).select(
        *columns
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return (
        rows.groupBy(*keys)
        .agg(*named(_rows="count(*)"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def _bloom_word_and_mask(columns: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's word index in the Bloom filter and its three-bit mask in that word."""
    key_hash = f"xxhash64({', '.join(map(identifier, columns))})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"shiftrightunsigned({key_hash}, {64 - SLOT_BITS})", f"({' | '.join(bits)})"
