"""Event cleaning for player aggregates: standardise names and quarantine rows with null keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions import first_match, named
from touchline.operators.latest import latest_per_key
from touchline.operators.lookup import lookup_join, prevent_broadcast
from touchline.operators.sieve import find_duplicate_keys, split_by_bloom_filter
from touchline.operators.stacking import union_by_name

HAS_KEYS = (
    "player_id IS NOT NULL AND tournament_id IS NOT NULL AND team_name IS NOT NULL"
)

_NAME = "struct(family_name, given_name)"
_REPAIR_EXPRS = {
    "team_name": "trim(team_name)",
    "family_name": "name.family_name",
    "given_name": "name.given_name",
}


def resolve_player_names(
    event_dfs: Iterable[DataFrame], players: DataFrame
) -> DataFrame:
    """Resolve a canonical `name` for each player who has an event with non-null keys.

    The name comes from the latest `players` record, even if it is null there. Players missing
    from `players` fall back to the maximum family name and maximum given name across their
    events. `respelled` is true if any of those events differs from the canonical name.
    """
    event_names = union_by_name(
        df.filter(HAS_KEYS).select("player_id", "family_name", "given_name")
        for df in event_dfs
    )
    fallback_name = (
        "struct(max(family_name) AS family_name, max(given_name) AS given_name)"
    )
    reference_names = latest_per_key(players, ["player_id"], ["key_id"]).select(
        "player_id", *named(listed=_NAME)
    )
    has_name_mismatch = "NOT (lowest <=> name AND highest <=> name)"
    return (
        event_names.groupBy("player_id")
        .agg(
            *named(
                spelled=fallback_name, lowest=f"min({_NAME})", highest=f"max({_NAME})"
            )
        )
        .join(reference_names, "player_id", "left")
        .select(
            "player_id",
            *named(name="coalesce(listed, spelled)", respelled=has_name_mismatch),
        )
    )


def repaired_events(events: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Deduplicate valid events, trim team names, apply canonical player names and add `status`.

    Full rows are shuffled only for events that may be duplicates or may belong to a player whose
    name needs correcting.
    """
    valid_events = events.filter(HAS_KEYS)
    name_corrections = canonical_names.filter("respelled").drop("respelled")
    clean_events, repair_candidates = split_by_bloom_filter(
        valid_events,
        find_duplicate_keys(valid_events, ["key_id"]),
        name_corrections.drop("name"),
    )
    with_corrections = lookup_join(
        _deduplicate_events(repair_candidates),
        prevent_broadcast(name_corrections),
        ["player_id"],
    )
    combined = union_by_name([clean_events, with_corrections]).withColumn(
        "name", expr(f"coalesce(name, {_NAME})")
    )
    is_unchanged = " AND ".join(
        f"{column} <=> {sql}" for column, sql in _REPAIR_EXPRS.items()
    )
    column_exprs = _REPAIR_EXPRS | {
        "status": first_match({"unchanged": is_unchanged}, otherwise="repaired")
    }
    return combined.withColumns(
        {column: expr(sql) for column, sql in column_exprs.items()}
    ).drop("name")


def get_quarantined_events(events: DataFrame) -> DataFrame:
    """Return events with a null player, tournament or team, with `status` set to 'quarantined'.

    Rows are deduplicated but not repaired.
    """
    return _deduplicate_events(events.filter(f"NOT ({HAS_KEYS})")).select(
        "*", *named(status="'quarantined'")
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per `key_id`. Rows that share a key are assumed to be identical."""
    return latest_per_key(events, ["key_id"], ["key_id"])
