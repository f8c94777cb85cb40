"""Data dictionary for the match tables: keys, properties and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from touchline.plans.match.form import LONG_FORM, SHORT_FORM
from touchline.storage.catalog import TableSpec


def _describe_side_columns(columns: dict[str, str]) -> dict[str, str]:
    return {
        name.format(side): description.format(side)
        for side in ("home", "away")
        for name, description in columns.items()
    }


def _describe_form_columns(metrics: dict[str, str]) -> dict[str, str]:
    return {
        f"form_{window_size}_{name}": f"{description} in the team's previous {window_size} matches."
        for window_size in (SHORT_FORM, LONG_FORM)
        for name, description in metrics.items()
    }


# Default column descriptions, which individual table specs can override.
COLUMN_DESCRIPTIONS = {
    "line_id": "Identifier of the delivered line.",
    "line_no": "Position of the line in its file; the header is line 1.",
    "source_file": "File in which the line was delivered.",
    "corrupt_record": "The malformed line, exactly as delivered.",
    "key_id": "The sender's row number.",
    "ingested_at": "When this version of the match was delivered.",
    "batch_id": "The load that brought this version of the match.",
    "row_hash": "MD5 of the source values, for telling changed rows from resent ones.",
    "period_start": "First year of the partition that holds the match; filter on it to read less.",
    "processed_at": "Start of the run that computed the row.",
    "match_id": "Identifier of the match.",
    "match_date": "Day of the match.",
    "tournament_id": "Identifier of the tournament edition.",
    "tournament_name": "Name of the tournament edition.",
    "stage_name": "Stage of the tournament, in the sender's words.",
    "stadium_name": "Ground where the match was played.",
    "city_name": "City of the ground.",
    "country_name": "Country that hosted the match.",
    "era": "Decade of the match date, written as 1990s.",
    "team": "Name under which the team played.",
    "team_code": "Short code under which the team played; not unique to a team.",
    "extra_time": "1 if extra time was played.",
    "penalty_shootout": "1 if there was a shoot-out.",
    "winner": "Name of the winning team, counting shoot-outs, or Draw.",
    "total_matches": "Number of matches that the row covers.",
    "total_draws": "Matches that ended level on goals, with or without a shoot-out.",
    "draws": "Matches that ended level on goals, with or without a shoot-out.",
    "draw_rate": "Percentage of the matches that ended level on goals.",
    "total_goals": "Goals of both sides together, without shoot-outs.",
    "avg_goals_per_match": "Mean goals per match, both sides together.",
    "max_goals_in_match": "Most goals in one match, both sides together.",
    "penalty_shootouts": "Matches that had a shoot-out.",
    "extra_time_matches": "Matches in which extra time was played.",
    "win_rate": "Percentage of the matches that the team won on goals.",
    "goals_scored": "Goals for the team, without shoot-outs.",
    "goals_conceded": "Goals against the team, without shoot-outs.",
    "points": "3 points for a win on goals and 1 for a draw.",
    **_describe_side_columns(
        {
            "{}_team": "Name of the {} team, trimmed.",
            "{}_team_name": "Name of the {} team, as delivered.",
            "{}_team_id": "Identifier of the {} team.",
            "{}_team_code": "Short code of the {} team.",
            "{}_team_score": "Goals of the {} team as delivered, with extra time.",
            "{}_goals": "Goals of the {} team, with extra time and without a shoot-out.",
            "{}_penalties": "Shoot-out score of the {} team; 0 if none is known.",
            "{}_wins": "Matches that the {} side won on goals.",
            "{}_win_rate": "Percentage of the matches that the {} side won on goals.",
        }
    ),
}

_SILVER_NAME = "matches_silver"


def _properties(quality_tier: str, **lineage: str) -> dict[str, str]:
    return {"subject": "matches", "quality_tier": quality_tier, **lineage}


BRONZE = TableSpec(
    "matches_bronze",
    "bronze",
    "Every well-formed line of the delivered match files, typed but otherwise untouched.",
    keys=["line_id"],
    columns=COLUMN_DESCRIPTIONS,
    properties=_properties("raw", source_format="csv", downstream=_SILVER_NAME),
)
QUARANTINE = TableSpec(
    "matches_quarantine",
    "bronze",
    "Delivered match lines that don't fit the layout, kept for repair.",
    keys=["line_id"],
    columns=COLUMN_DESCRIPTIONS,
    properties=_properties("rejected", source_format="csv"),
)


def _make_gold_spec(
    name: str,
    quality_tier: str,
    comment: str,
    keys: Sequence[str],
    columns: dict[str, str],
    time_key: str | None = None,
    partition_date: str | None = None,
) -> TableSpec:
    properties = _properties(quality_tier, source_table=_SILVER_NAME)
    descriptions = COLUMN_DESCRIPTIONS | columns
    return TableSpec(
        name, "gold", comment, keys, time_key, descriptions, properties, partition_date
    )


_GOLD_SPECS = (
    _make_gold_spec(
        "team_performance",
        "business_ready",
        "The all-time record of each team under each of its codes.",
        keys=["team", "team_code"],
        columns={
            "total_wins": "Matches won on goals.",
            "total_losses": "Matches lost on goals.",
            "total_goals_scored": COLUMN_DESCRIPTIONS["goals_scored"],
            "total_goals_conceded": COLUMN_DESCRIPTIONS["goals_conceded"],
            "goal_difference": "Goals for minus goals against.",
            **_describe_side_columns(
                {
                    "{}_matches": "Matches that the team played as the {} side.",
                    "{}_wins": "Matches that the team won on goals as the {} side.",
                }
            ),
        },
    ),
    _make_gold_spec(
        "tournament_summary",
        "business_ready",
        "Matches, goals, draws and dates of each tournament edition.",
        keys=["tournament_name"],
        columns={
            "start_date": "Day of the first match.",
            "end_date": "Day of the last match.",
        },
    ),
    _make_gold_spec(
        "head_to_head",
        "business_ready",
        "The all-time record of every pair of teams that has met.",
        keys=["team_1", "team_2"],
        columns={
            "team_1": "The smaller of the two team names, by code point.",
            "team_2": "The greater of the two team names, by code point.",
            "total_meetings": "Matches between the two, whoever was at home.",
            "team_1_wins": "Meetings that team_1 won, counting shoot-outs.",
            "team_2_wins": "Meetings that team_2 won, counting shoot-outs.",
            "draws": "Meetings that neither goals nor a shoot-out decided.",
            "team_1_total_goals": "Goals of team_1 in the meetings.",
            "team_2_total_goals": "Goals of team_2 in the meetings.",
            "first_meeting": "Day of the earliest meeting.",
            "last_meeting": "Day of the latest meeting.",
            "tournaments_faced": "Tournament editions in which the two met.",
        },
    ),
    _make_gold_spec(
        "team_form",
        "ml_feature",
        "Each team's form going into each of its matches, never including that match.",
        keys=["team", "match_id"],
        time_key="match_date",
        partition_date="match_date",
        columns={
            "opponent": "Name of the other team.",
            "is_home": "Whether the team was the home side.",
            "result": "W, D or L for the team, by goals alone.",
            "team_match_number": "Position of the match in the team's history, from 1.",
            "days_since_last_match": "Days since the team's previous match.",
            "prev_result": "The team's result in its previous match.",
            **_describe_form_columns(
                {
                    "matches": "Matches available, 0 at the start,",
                    "wins": "Wins",
                    "draws": "Draws",
                    "losses": "Losses",
                    "points": "Points",
                    "win_rate": "Percentage of wins",
                    "goals_scored": "Goals for",
                    "goals_conceded": "Goals against",
                    "avg_goals_scored": "Mean goals for",
                    "avg_goals_conceded": "Mean goals against",
                }
            ),
        },
    ),
    _make_gold_spec(
        "home_advantage",
        "ml_feature",
        "How the home side fares by decade, stage and host country.",
        keys=["era", "stage_name", "country_name"],
        columns={
            "home_advantage_index": "Home wins minus away wins, as a percentage of the matches.",
            **_describe_side_columns(
                {
                    "total_{}_goals": "Goals of the {} sides.",
                    "avg_{}_goals": "Mean goals of the {} side per match.",
                }
            ),
        },
    ),
    _make_gold_spec(
        "stage_performance",
        "ml_feature",
        "The record of each team at each kind of tournament stage.",
        keys=["team", "team_code", "stage_category"],
        columns={
            "stage_category": "Kind of stage, derived from the words in the stage's name.",
            "matches_played": "Matches of the team at this kind of stage.",
            "wins": "Matches won on goals.",
            "losses": "Matches lost on goals.",
            "tournaments_at_stage": "Tournament editions in which the team played such a match.",
            "goals_per_match": "Mean goals for the team.",
            "goals_conceded_per_match": "Mean goals against the team.",
        },
    ),
    _make_gold_spec(
        "upset_analysis",
        "ml_feature",
        "Favourite and underdog of every match by career win rate, and whether the underdog won.",
        keys=["match_id"],
        partition_date="match_date",
        columns={
            "favorite": "The team with the higher career win rate; the home team on a tie.",
            "underdog": "The team that isn't the favourite.",
            "win_rate_gap": "Percentage points between the two career win rates.",
            "gap_bucket": "The range that the gap falls in, its upper bound included.",
            "is_upset": "Whether a team with a strictly lower rate won, counting shoot-outs.",
            "is_draw": "Whether the match had no winner.",
            **_describe_side_columns(
                {
                    "{}_career_win_rate": "The {} team's win percentage, later matches included."
                }
            ),
        },
    ),
    _make_gold_spec(
        "era_trends",
        "analytics",
        "Scoring, outcomes and closeness of matches by decade.",
        keys=["era"],
        columns={
            "tournaments": "Tournament editions with a match in the decade.",
            "distinct_teams": "Team names that appeared as the home side.",
            "close_matches": "Matches with at most one goal between the sides.",
            "blowouts": "Matches with four or more goals between the sides.",
            "penalty_rate": "Percentage of the matches that had a shoot-out.",
            "close_match_rate": "Percentage of the matches that were close.",
            "blowout_rate": "Percentage of the matches that were blowouts.",
        },
    ),
)
GOLD = {spec.name: spec for spec in _GOLD_SPECS}

TOURNAMENT_HOSTS = _make_gold_spec(
    "tournament_hosts",
    "analytics",
    "The host, size and field of teams of each tournament edition.",
    keys=["tournament_name"],
    columns={
        "host_country": "The country that staged most of the matches.",
        "distinct_teams": "Team names that appeared on either side.",
    },
)

SILVER = TableSpec(
    _SILVER_NAME,
    "silver",
    "One row per valid match in its latest version, with trimmed text and the result derived.",
    keys=["match_id"],
    columns={
        **COLUMN_DESCRIPTIONS,
        "winning_side": "home or away, counting shoot-outs; null without a winner.",
        "match_outcome": "home_win, away_win or draw, by goals alone.",
        "goal_difference": "Goals between the two sides, never negative.",
        "decided_by_penalties": "Whether there was a shoot-out.",
    },
    properties=_properties(
        "cleansed", source_table=BRONZE.name, downstream=",".join(GOLD)
    ),
    partition_date="match_date",
)
