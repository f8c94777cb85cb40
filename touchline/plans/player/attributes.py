"""Player name, gender and position attributes. The lookup joins never add or drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions import first_match, named, percent, rows_of, text
from touchline.operators.latest import latest_per_key
from touchline.operators.lookup import lookup_join

# A player known by one name has the given name 'not applicable'.
PLAYER_NAME = (
    "if(given_name = 'not applicable', family_name, given_name || ' ' || family_name)"
)

_POSITION_COLUMNS = ("player_id", "tournament_id", "position_name", "position_code")


def player_genders(players: DataFrame, unknown_label: str = "Male") -> DataFrame:
    """Derive `gender` from each player's latest record, using `unknown_label` for a null flag."""
    gender_expr = first_match(
        {"Female": "female = 1", "Male": "female <> 1"}, otherwise=unknown_label
    )
    latest_flags = players.groupBy("player_id").agg(
        *named(female="max_by(female, key_id)")
    )
    return latest_flags.select("player_id", *named(gender=gender_expr))


def with_gender(df: DataFrame, genders: DataFrame) -> DataFrame:
    """Add `gender` from `player_genders` rows; it is null for unmatched players."""
    return lookup_join(df, genders, ["player_id"])


def tournament_positions(squads: DataFrame) -> DataFrame:
    """Return the position from the latest squad record for each player and tournament."""
    valid_squads = squads.filter("player_id IS NOT NULL AND tournament_id IS NOT NULL")
    latest_records = latest_per_key(
        valid_squads, ["player_id", "tournament_id"], ["key_id"]
    )
    return latest_records.select(*_POSITION_COLUMNS)


def with_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `position_name` and `position_code` from `tournament_positions` rows."""
    return lookup_join(df, positions, ["player_id", "tournament_id"])


def latest_position(squads: DataFrame) -> DataFrame:
    """Return each player's position in their most recent tournament, even if it is null."""
    valid_squads = squads.filter("player_id IS NOT NULL")
    latest_records = latest_per_key(
        valid_squads, ["player_id"], ["tournament_id", "key_id"]
    )
    return latest_records.select(*_POSITION_COLUMNS)


def position_coverage(df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Return the count and percentage of rows with a position for each `dataset` in `datasets`."""
    count_exprs = {
        name: f"struct(count_if(dataset = {text(name)}) AS total,"
        f" count_if(dataset = {text(name)} AND position_name IS NOT NULL) AS placed)"
        for name in datasets
    }
    return df.agg(*named(**count_exprs)).select(
        rows_of(
            {
                "dataset": text(name),
                "total_rows": f"{name}.total",
                "with_position": f"{name}.placed",
                "coverage_pct": percent(f"{name}.placed", f"{name}.total"),
            }
            for name in datasets
        )
    )
