"""Queries that combine matches with their events, and approximate aggregates by decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import events
from touchline.queries.inputs import load_silver_matches
from touchline.sources.tables import read_table, make_table_reader


def tournament_cross_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tournament across matches, goals, bookings and substitutions."""
    table_reader = make_table_reader(spark, data_dir)
    return events.tournament_cross_summary(
        load_silver_matches(spark, data_dir),
        table_reader("goals"),
        table_reader("bookings"),
        table_reader("substitutions"),
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose goal event counts differ from the recorded score."""
    goals = read_table(spark, data_dir, "goals")
    return events.find_score_mismatches(load_silver_matches(spark, data_dir), goals)


def era_participation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of players, teams and matches, per decade and overall."""
    return events.era_participation(read_table(spark, data_dir, "player_appearances"))


def event_minute_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of goal, booking and substitution minutes.

    Useful for choosing the thresholds for early and late events.
    """
    table_reader = make_table_reader(spark, data_dir)
    event_tables = {
        "goal": "goals",
        "booking": "bookings",
        "substitution": "substitutions",
    }
    return events.minute_quantiles(
        {kind: table_reader(name) for kind, name in event_tables.items()}
    )
