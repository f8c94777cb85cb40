"""Tests for match business rules on handwritten rows, and for the main physical plans."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from tests.support import (
    INGESTED_AT,
    index_by_key,
    match,
    get_physical_plan,
    generate_matches,
    table,
    to_sorted_tuples,
)
from touchline.plans.freshness import freshness
from touchline.plans.match import form, network, quality, records, upsets
from touchline.plans.match.perspectives import team_matches
from touchline.plans.match.silver import current_matches
from touchline.queries.inputs import load_silver_matches


@pytest.fixture
def silver(spark):
    return lambda *rows: current_matches(table(spark, "match_records", rows))


def make_shootout_match(match_id, home_penalties, away_penalties, flag=1):
    scores = {
        "home_team_score_penalties": home_penalties,
        "away_team_score_penalties": away_penalties,
    }
    return match(match_id, "A", "B", 1, 1, penalty_shootout=flag, **scores)


def test_silver_keeps_latest_version_and_drops_match_if_it_is_invalid(silver):
    matches_df = silver(
        match("corrected", "A", "B", 1, 0, loaded=1),
        match(" corrected ", "A", "B", 2, 0, loaded=1),
        match("corrected", "A", "B", 3, 0, loaded=0),
        match("withdrawn", "A", "B", 1, 0),
        match("withdrawn", "A", "B", None, 0, loaded=1),
        match("alone", "A ", " A"),
        match("too high", "A", "B", 21, 0),
        match("absurd", "A", "B", 2**31 - 1, -(2**31)),
        match("undated", "A", "B", match_date=None),
        match(None, "A", "B"),
        match("no-break space", " A\u00a0", "A", 20, 0),
    )
    assert to_sorted_tuples(
        matches_df, "match_id", "home_team", "total_goals", "goal_difference"
    ) == [
        ("corrected", "A", 2, 2),
        ("no-break space", "A\u00a0", 20, 20),
    ]


def test_shootout_winner_requires_complete_unequal_scores(silver):
    matches_df = silver(
        make_shootout_match("1 decided", 3, 4),
        make_shootout_match("2 level", 4, 4),
        make_shootout_match("3 incomplete", 4, None),
        make_shootout_match("4 not flagged", 5, 3, flag=None),
    )
    columns = (
        "match_id",
        "winner",
        "match_outcome",
        "away_penalties",
        "decided_by_penalties",
    )
    assert to_sorted_tuples(matches_df, *columns) == [
        ("1 decided", "B", "draw", 4, True),
        ("2 level", "Draw", "draw", 4, True),
        ("3 incomplete", "Draw", "draw", 0, True),
        ("4 not flagged", "Draw", "draw", 3, False),
    ]


def test_draws_do_not_count_as_wins_for_team_named_draw(silver):
    head_to_head_df = records.head_to_head(
        silver(match("1", "Draw", "Zed"), match("2", "Zed", "Draw", 0, 2))
    )
    assert to_sorted_tuples(
        head_to_head_df, "team_1", "team_1_wins", "team_2_wins", "draws"
    ) == [("Draw", 1, 0, 1)]


def test_form_window_excludes_current_match(silver):
    form_df = form.team_form(
        silver(*(match(f"M{n}", "A", "B", n, 1, on=3 * n) for n in range(7)))
    )
    history = index_by_key(form_df.filter("team = 'A'"), "team_match_number")
    first, last = history[1], history[7]
    assert (first.form_5_matches, first.form_5_wins, first.prev_result) == (
        0,
        None,
        None,
    )
    assert (last.form_5_wins, last.form_5_draws, last.form_5_avg_goals_scored) == (
        4,
        1,
        3.0,
    )
    assert (last.form_10_losses, last.form_10_win_rate, last.days_since_last_match) == (
        1,
        66.7,
        3,
    )


def test_current_form_shuffles_only_latest_matches_per_partition(silver):
    current_form_df = form.current_form(
        team_matches(silver(match("1", "A", "B", 1, 0), match("2", "B", "A")))
    )
    assert "row_number(), 10, Partial" in get_physical_plan(current_form_df)
    assert to_sorted_tuples(
        current_form_df, "team", "last_match_id", "form_5_points", "form_10_win_rate"
    ) == [
        ("A", "2", 4, 50.0),
        ("B", "2", 1, 0.0),
    ]


def test_equal_win_rates_favour_home_team_without_flagging_upset(silver):
    upsets_df = upsets.upset_analysis(
        silver(match("1", "A", "B", 0, 1), match("2", "B", "A", 0, 1))
    )
    assert to_sorted_tuples(
        upsets_df, "favorite", "winner", "gap_bucket", "is_upset"
    ) == [
        ("A", "B", "0-5%", False),
        ("B", "A", "0-5%", False),
    ]


def test_strength_ratings_satisfy_fixed_point_equation(silver):
    rows = generate_matches(60)
    ratings = index_by_key(network.strength_rating(silver(*rows)), "team")
    for team, rating in ratings.items():
        results = [
            (
                row[f"{other_side}_team_name"],
                row[f"{side}_team_score"] - row[f"{other_side}_team_score"],
            )
            for row in rows
            for side, other_side in (("home", "away"), ("away", "home"))
            if row[f"{side}_team_name"] == team
        ]
        points_share = sum(
            (goal_diff > 0) + (goal_diff == 0) / 2 for _, goal_diff in results
        ) / len(results)
        avg_opponent_strength = sum(
            ratings[opponent].strength for opponent, _ in results
        ) / len(results)
        expected = (
            len(results),
            points_share,
            avg_opponent_strength,
            (points_share + avg_opponent_strength) / 2,
        )
        assert rating[1:] == pytest.approx(expected, abs=2e-9)


def test_identity_groups_link_teams_transitively_by_shared_name(silver):
    id_name_pairs = [
        ("T3", "Old"),
        ("T2", "Old"),
        ("T2", "New"),
        ("T1", "New"),
        ("T4", "new"),
    ]
    rows = [
        match(str(n), name, "X", home_team_id=team_id)
        for n, (team_id, name) in enumerate(id_name_pairs)
    ]
    assert to_sorted_tuples(network.identity_groups(silver(*rows))) == [
        ("T1", 1, "T1", 3, 4),
        ("T2", 2, "T1", 3, 4),
        ("T3", 1, "T1", 3, 4),
        ("T4", 1, "T4", 1, 1),
    ]


def test_missing_column_fails_its_checks_without_masking_others(spark):
    bronze_df = table(spark, "match_records", generate_matches(3)).drop(
        "match_date", "batch_id"
    )
    assert to_sorted_tuples(quality.check_bronze_contract(bronze_df)) == [
        ("earliest_year", None, False),
        ("min_rows", 3, False),
        ("missing_columns", 2, False),
        ("null_match_id", 0, True),
        ("null_metadata", 3, False),
    ]


def test_freshness_check_uses_unrounded_staleness(spark):
    bronze_df = table(spark, "match_records", generate_matches(1))
    deadline = INGESTED_AT + timedelta(hours=168)
    past_deadline = deadline + timedelta(seconds=1)
    freshness_df = freshness(
        bronze_df, "ingested_at", [deadline, past_deadline], ["dev", "prod"]
    )
    assert to_sorted_tuples(
        freshness_df, "environment", "is_stale", "staleness_hours", "action"
    ) == [
        ("dev", False, 168.0, "proceed"),
        ("dev", True, 168.0, "warn"),
        ("prod", False, 168.0, "proceed"),
        ("prod", True, 168.0, "fail"),
    ]
    empty_source_freshness_df = freshness(
        bronze_df.limit(0), "ingested_at", [deadline], ["prod"]
    )
    assert to_sorted_tuples(
        empty_source_freshness_df, "is_stale", "staleness_hours", "action"
    ) == [(False, None, "warn")]


@pytest.mark.parametrize("team_plan", [form.team_form, records.team_performance])
def test_team_plans_scan_once_and_shuffle_only_to_deduplicate_and_group(
    spark, test_data, configure, team_plan
):
    configure({"spark.sql.maxMetadataStringLength": 5000})
    plan = get_physical_plan(
        team_plan(load_silver_matches(spark, str(test_data / "sf0.001")))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    read_schema = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert (
        "home_team_name" in read_schema
        and "stadium_name" not in read_schema
        and "team_id" not in read_schema
    )
