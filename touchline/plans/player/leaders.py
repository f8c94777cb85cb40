"""Player leaderboards. Tied players share a rank, and all ties at the cutoff are included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import named, ratio, rows_of, text
from touchline.operators.ranking import Rank, filter_top_ranked, with_ranks
from touchline.plans.player.attributes import (
    PLAYER_NAME,
    tournament_positions,
    with_position,
)
from touchline.plans.player.totals import PLAYER_KEYS, with_matches_played
from touchline.session import materialize

# Maps each all-time leaderboard to the career metric it ranks by.
LEADERBOARDS = {
    "goals": "num_goals",
    "bookings": "num_bookings",
    "subbed_on": "times_subbed_on",
    "subbed_off": "times_subbed_off",
    "shootout_goals": "penalty_shootout_goals",
}

_IDENTIFIED = "player_id IS NOT NULL AND tournament_id IS NOT NULL"


def top_scorers(
    scorers: DataFrame, top_n: int = 5, squads: DataFrame | None = None
) -> DataFrame:
    """Return each tournament's top scorers from materialized per-tournament goal totals.

    If `scorers` has no position columns, pass `squads`. Positions are then looked up for the
    top-ranked players only.
    """
    leaders = filter_top_ranked(scorers, ["num_goals"], top_n, within=["tournament_id"])
    if squads is not None:
        leaders = with_position(leaders, tournament_positions(squads))
    return leaders.selectExpr(
        "tournament_id",
        "rank",
        "player_id",
        f"{PLAYER_NAME} AS player_name",
        "team_name",
        "num_goals",
        "position_code",
    )


def all_time_leaders(careers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players on each all-time leaderboard from `career_totals` rows."""
    unpivot_expr = rows_of(
        {"category": text(category), "total": metric}
        for category, metric in LEADERBOARDS.items()
    )
    entries = materialize(careers.select(*PLAYER_KEYS, *LEADERBOARDS.values())).select(
        *PLAYER_KEYS, unpivot_expr
    )
    leaders = filter_top_ranked(
        entries.filter("total > 0"), ["total"], top_n, within=["category"]
    )
    return leaders.select("category", *PLAYER_KEYS, "total", "rank")


def scoring_rate(goals: DataFrame, appearances: DataFrame) -> DataFrame:
    """Rank each tournament's scorers by goals per match. Those with no appearances are unranked."""
    keys = ["player_id", "tournament_id"]
    goal_counts = (
        goals.filter(_IDENTIFIED).groupBy(*keys).agg(*named(num_goals="count(goal_id)"))
    )
    rates = with_matches_played(goal_counts, appearances, keys).select(
        "*", *named(goals_per_match=ratio("num_goals", "num_matches"))
    )
    return with_ranks(
        materialize(rates), [Rank("rank", "goals_per_match")], ["tournament_id"]
    )


def least_booked(
    appearances: DataFrame, bookings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the least-booked players with an appearance, breaking ties by most matches played."""
    match_counts = (
        appearances.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(*named(num_matches="count(match_id)"))
    )
    booking_counts = bookings.groupBy("player_id").agg(
        *named(cards="count(booking_id)")
    )
    player_totals = match_counts.join(booking_counts, "player_id", "left").selectExpr(
        "player_id", "coalesce(cards, 0) AS num_bookings", "num_matches"
    )
    return filter_top_ranked(
        materialize(player_totals), ["-num_bookings", "num_matches"], top_n
    )


def most_substituted(substitutions: DataFrame) -> DataFrame:
    """Return the most substituted players per tournament and direction (off or on)."""
    counts = (
        substitutions.filter(_IDENTIFIED)
        .groupBy("tournament_id", "player_id")
        .agg(*named(times_off="sum(going_off)", times_on="sum(coming_on)"))
    )
    unpivot_expr = rows_of(
        {"direction": text(direction), "times": f"times_{direction}"}
        for direction in ("off", "on")
    )
    entries = materialize(counts).select("tournament_id", "player_id", unpivot_expr)
    leaders = filter_top_ranked(
        entries.filter("times > 0"),
        ["times"],
        places=1,
        within=["tournament_id", "direction"],
    )
    return leaders.select("tournament_id", "direction", "player_id", "times")
