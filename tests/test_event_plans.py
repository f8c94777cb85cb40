"""Test team and player rules on handwritten rows, and error bounds of approximate aggregations."""

from __future__ import annotations

import numpy as np

from tests.support import (
    index_by_key,
    connect_duckdb,
    match,
    get_physical_plan,
    table,
    to_sorted_tuples,
)
from touchline.plans import events
from touchline.plans.match.silver import current_matches
from touchline.plans.player import attributes, totals
from touchline.plans.team import flags, scorecards
from touchline.queries import events as queries
from touchline.queries.players import top_scorers
from touchline.sources.tables import read_table

DECADE_SQL = "coalesce(decade(match_date) || '0s', 'unknown')"


def test_team_without_match_ids_has_null_score_and_rank(spark):
    bookings = [
        {"team_name": "A", "match_id": "M1", "yellow_card": 1, "minute_regulation": 30},
        {"team_name": "A", "match_id": "M1", "second_yellow_card": 1, "red_card": 1},
        {"team_name": "B", "match_id": None, "yellow_card": 1},
    ]
    scorecard_df = scorecards.discipline_all_time(
        flags.booking_flags(table(spark, "bookings", bookings))
    )
    columns = (
        "aggression_score",
        "discipline_type",
        "discipline_rank",
        "is_most_aggressive_team",
    )
    assert to_sorted_tuples(scorecard_df, "team_name", *columns) == [
        ("A", 9.5, "Moderate", 1, "Yes"),
        ("B", None, "Disciplined Team", None, "No"),
    ]


def test_latest_squad_record_is_used_even_with_null_position(spark):
    records = [
        (1, "C-1994", "GK"),
        (2, "C-1994", "DF"),
        (3, "C-1998", None),
        (4, None, "FW"),
    ]
    rows = [
        {
            "key_id": key,
            "player_id": "P",
            "tournament_id": tournament,
            "position_code": code,
        }
        for key, tournament, code in records * 2
    ]
    squads_df = table(spark, "squads", rows)
    columns = ("tournament_id", "position_code")
    positions_df = attributes.tournament_positions(squads_df)
    assert to_sorted_tuples(positions_df, *columns) == [
        ("C-1994", "DF"),
        ("C-1998", None),
    ]
    assert to_sorted_tuples(attributes.latest_position(squads_df), *columns) == [
        ("C-1998", None)
    ]


def test_labels_unknown_genders_and_excludes_own_goals(spark):
    records = [(2, "P1", 1), (1, "P1", 0), (3, "P2", None)]
    players = [
        {"key_id": key, "player_id": player_id, "female": flag}
        for key, player_id, flag in records
    ]
    genders_df = attributes.player_genders(
        table(spark, "players", players), unknown_label="Unknown"
    )
    scorers = [("P1", 0), ("P1", 1), ("P2", None), ("P3", 0)]
    rows = [
        {"goal_id": "G", "player_id": player_id, "own_goal": own_goal}
        for player_id, own_goal in scorers
    ]
    totals_df = totals.aggregate_all_time(
        totals.exclude_own_goals(table(spark, "goals", rows)), "goals"
    )
    labelled_df = attributes.with_gender(totals_df, genders_df)
    assert to_sorted_tuples(labelled_df, "player_id", "num_goals", "gender") == [
        ("P1", 1, "Female"),
        ("P2", 1, "Unknown"),
        ("P3", 1, None),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, test_data):
    folder = test_data / "sf0.1"
    estimates = index_by_key(
        queries.era_participation_approx(spark, str(folder)), "era"
    )
    exact = connect_duckdb(folder).sql(
        f"""SELECT coalesce({DECADE_SQL}, 'all'), count(*), count(DISTINCT player_id),
                   count(DISTINCT team_id), count(DISTINCT match_id)
            FROM player_appearances GROUP BY ROLLUP ({DECADE_SQL})"""
    )
    assert len(exact) == len(estimates)
    for era, row_count, *distinct_counts in exact.fetchall():
        assert estimates[era].appearance_rows == row_count
        for estimate, count in zip(estimates[era][2:], distinct_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, test_data):
    appearances_df = read_table(spark, str(test_data / "sf0.01"), "player_appearances")
    baseline, with_duplicates = (
        to_sorted_tuples(events.era_participation(df).drop("appearance_rows"))
        for df in (appearances_df, appearances_df.union(appearances_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_minute_quantile_rank_error_is_within_one_percent(spark, test_data):
    folder = test_data / "sf0.1"
    estimates = {
        row[:2]: row
        for row in queries.event_minute_quantiles_approx(spark, folder).collect()
    }
    for event_type in ("goal", "booking", "substitution"):
        exact = connect_duckdb(folder).sql(
            f"SELECT {DECADE_SQL}, list(minute_regulation) FROM {event_type}s"
            " WHERE minute_regulation IS NOT NULL GROUP BY ALL"
        )
        for era, minute_values in exact.fetchall():
            row, minutes = estimates.pop((event_type, era)), np.array(minute_values)
            assert row.event_count == len(minutes)
            for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:], strict=True):
                assert estimate in minutes
                assert (minutes < estimate).sum() <= (quantile + 0.01) * len(
                    minutes
                ) + 1
                assert (minutes <= estimate).sum() >= (quantile - 0.01) * len(
                    minutes
                ) - 1
    assert not estimates


def test_goal_efficiency_includes_goalless_matches_and_requires_five_matches(spark):
    match_rows = [
        match(f"M{n}", "A", f"B{n}", home_team_id="A", away_team_id="B")
        for n in range(5)
    ]
    match_rows.append(
        match("no goal data", "A", "B0", home_team_id="A", tournament_id="C-2")
    )
    goals = [
        {
            "key_id": key,
            "tournament_id": "C-1",
            "match_id": "M0",
            "team_id": team,
            "penalty": key,
        }
        for key, team in [(0, "A"), (1, "A"), (1, "A"), (2, "B")]
    ]
    matches_df = current_matches(table(spark, "match_records", match_rows))
    ranked_df = scorecards.goal_efficiency(table(spark, "goals", goals), matches_df)
    assert to_sorted_tuples(ranked_df) == [("A", "A", 2, 5, 0, 1, 0, 0.4, 1, "Yes")]


def test_positions_are_joined_after_top_five_filter(spark, test_data):
    plan = get_physical_plan(top_scorers(spark, str(test_data / "sf0.001")))
    last_join, earlier_join = [line for line in plan.splitlines() if "Join" in line]
    assert "player_id" in last_join and "num_goals" in earlier_join
