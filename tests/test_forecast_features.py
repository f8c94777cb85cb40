"""Test that forecast features prune history no fixture needs without changing feature values."""

from __future__ import annotations

import pytest

from tests.support import (
    index_by_key,
    date_from_offset,
    get_physical_plan,
    generate_matches,
    table,
)
from touchline.model import forecast
from touchline.operators.asof import asof_join
from touchline.operators.history import HOT_KEY_ROWS_SETTING
from touchline.plans.match.silver import current_matches
from touchline.session import materialize

SORTED_MATCHES = sorted(
    generate_matches(150), key=lambda row: (row["match_date"], row["match_id"])
)


@pytest.fixture(scope="module")
def matches(spark):
    return materialize(current_matches(table(spark, "match_records", SORTED_MATCHES)))


def get_prior_matches(team: str, cutoff_date) -> list[tuple]:
    """Return (date, goals scored, opponent) for the team's matches before the cutoff, oldest first."""
    return [
        (
            row["match_date"],
            row[f"{side}_team_score"],
            row[f"{opponent_side}_team_name"],
        )
        for row in SORTED_MATCHES
        for side, opponent_side in (("home", "away"), ("away", "home"))
        if row[f"{side}_team_name"] == team and row["match_date"] < cutoff_date
    ]


@pytest.mark.parametrize("hot_key_rows", [60, 1_000_000])
def test_fixture_features_prune_history_before_asof_join(
    spark, matches, configure, monkeypatch, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    fact_counts = []

    def asof_join_spy(probes, facts, *args, **kwargs):
        fact_counts.append(facts.count())
        return asof_join(probes, facts, *args, **kwargs)

    monkeypatch.setattr(forecast, "asof_join", asof_join_spy)
    fixture_rows = [
        {
            "fixture_id": day,
            "fixture_date": date_from_offset(day),
            "home_team_name": "T0",
            "away_team_name": "T1",
        }
        for day in range(42, 54)
    ]
    features_df = forecast.build_fixture_features(
        table(spark, "fixtures", fixture_rows), matches
    )
    features_by_id = index_by_key(features_df, "fixture_id")
    assert len(features_by_id) == len(fixture_rows)
    for day, row in features_by_id.items():
        for side, team, opponent in (("home", "T0", "T1"), ("away", "T1", "T0")):
            dates, goals, opponents = zip(
                *get_prior_matches(team, date_from_offset(day))
            )
            assert row[f"{side}_history"] == len(dates)
            assert row[f"{side}_days_rest"] == (date_from_offset(day) - dates[-1]).days
            assert row[f"{side}_form_5_avg_goals"] == sum(goals[-5:]) / 5
            assert row.prior_meetings == opponents.count(opponent)
    form_count, head_to_head_count = fact_counts
    assert (
        form_count < 2 * len(SORTED_MATCHES) / 3
        and head_to_head_count < len(SORTED_MATCHES) / 3
    )


def test_training_set_joins_only_prior_meetings(matches):
    plan = get_physical_plan(forecast.training_set(matches))
    assert plan.count("Join") == 1 and "Broadcast" not in plan
