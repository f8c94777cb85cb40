"""Per-player event aggregates.

Events are grouped by player id, name and team exactly as they appear in the input. Rows are not
deduplicated, and an own goal is credited to the player who scored it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from touchline.functions import flag, named
from touchline.operators.lookup import lookup_join, prevent_broadcast
from touchline.operators.stacking import union_by_name
from touchline.plans.player.attributes import PLAYER_NAME, latest_position
from touchline.sources.tables import TableReader

PLAYER_KEYS = ("player_id", "family_name", "given_name", "team_name")

# For each event table, the row-level expressions that are summed into player metrics.
EVENT_METRICS = {
    "goals": {"num_goals": flag("goal_id IS NOT NULL")},
    "bookings": {
        "num_bookings": flag("booking_id IS NOT NULL"),
        "yellow_cards": flag("yellow_card = 1"),
        "red_cards": flag("red_card = 1"),
    },
    "substitutions": {"times_subbed_on": "coming_on", "times_subbed_off": "going_off"},
    "penalty_kicks": {
        "penalty_shootout_goals": flag("converted = 1"),
        "num_penalty_kicks": flag("penalty_kick_id IS NOT NULL"),
    },
}
EVENT_KINDS = tuple(EVENT_METRICS)


def exclude_own_goals(goals: DataFrame) -> DataFrame:
    """Filter out own goals, for metrics that shouldn't credit them to the scorer."""
    return goals.filter("NOT own_goal <=> 1")


def aggregate_per_tournament(events: DataFrame, kind: str) -> DataFrame:
    """Aggregate the metrics for one event kind by player and tournament."""
    return _sum_metrics(
        _select_event_metrics(events, kind),
        [*PLAYER_KEYS, "tournament_id"],
        EVENT_METRICS[kind],
    )


def aggregate_all_time(events: DataFrame, kind: str) -> DataFrame:
    """Aggregate the metrics for one event kind by player across all tournaments."""
    return _sum_metrics(
        _select_event_metrics(events, kind), PLAYER_KEYS, EVENT_METRICS[kind]
    )


def roll_up_to_all_time(tournament_metrics: DataFrame, kind: str) -> DataFrame:
    """Roll up per-tournament metrics to all-time totals, keeping the input's `gender` column."""
    totals = _sum_metrics(
        tournament_metrics, [*PLAYER_KEYS, "gender"], EVENT_METRICS[kind]
    )
    return totals.select(*PLAYER_KEYS, *EVENT_METRICS[kind], "gender")


def with_matches_played(
    df: DataFrame, appearances: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add `num_matches`, the appearance count per join key; null if there are no appearances."""
    match_counts = appearances.groupBy(*join_keys).agg(
        *named(num_matches="count(match_id)")
    )
    return lookup_join(df, match_counts, join_keys)


def career_totals(table_reader: TableReader) -> DataFrame:
    """Aggregate all metrics for every player with an event, filling missing metrics with 0.

    The event tables are unioned and aggregated in one shuffle instead of being joined.
    """
    events = union_by_name(
        _select_event_metrics(table_reader(kind), kind) for kind in EVENT_KINDS
    )
    metric_cols = [name for kind in EVENT_KINDS for name in EVENT_METRICS[kind]]
    return _sum_metrics(events, PLAYER_KEYS, metric_cols).fillna(0, metric_cols)


def scorer_careers(totals_reader: TableReader, squads: DataFrame) -> DataFrame:
    """Build a career summary for every scorer from the all-time totals of each event kind.

    Metrics from the other event kinds are aggregated by player id and team, so that variant
    spellings of a name are combined.
    """
    other_kinds = [kind for kind in EVENT_KINDS if kind != "goals"]
    metric_cols = [name for kind in other_kinds for name in EVENT_METRICS[kind]]
    other_totals = _sum_metrics(
        union_by_name(map(totals_reader, other_kinds)),
        ["player_id", "team_name"],
        metric_cols,
    )
    scorers = lookup_join(
        totals_reader("goals"),
        prevent_broadcast(other_totals),
        ["player_id", "team_name"],
    )
    careers = scorers.fillna(0, metric_cols)
    return lookup_join(
        careers, prevent_broadcast(latest_position(squads)), ["player_id"]
    ).selectExpr(
        *PLAYER_KEYS,
        f"{PLAYER_NAME} AS player_name",
        "gender",
        "position_name",
        "position_code",
        "num_goals AS career_goals",
        "num_bookings AS career_bookings",
        "yellow_cards",
        "red_cards",
        "times_subbed_on AS career_subs_on",
        "times_subbed_off AS career_subs_off",
        "penalty_shootout_goals",
        "num_penalty_kicks",
    )


def _select_event_metrics(events: DataFrame, kind: str) -> DataFrame:
    return events.select(*PLAYER_KEYS, "tournament_id", *named(**EVENT_METRICS[kind]))


def _sum_metrics(
    df: DataFrame, group_keys: Sequence[str], metric_cols: Iterable[str]
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *named(**{name: f"sum({name})" for name in metric_cols})
    )
