"""Reshape matches into per-team and head-to-head views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import first_match, named

WIN_POINTS = 3
DRAW_POINTS = 1

_SHARED_COLUMNS = ("match_id", "match_date", "tournament_name", "stage_name", "winner")
# Silver columns needed to build both views.
RESULT_COLUMNS = (
    *_SHARED_COLUMNS,
    *("home_team", "home_team_id", "home_team_code", "home_goals"),
    *("away_team", "away_team_id", "away_team_code", "away_goals"),
    "winning_side",
)


def team_matches(matches: DataFrame) -> DataFrame:
    """Explode each silver match into two rows, one per team, in a single scan.

    `result` is 'W', 'D' or 'L' based on goals only, ignoring shoot-outs.
    """
    # Selecting each column by side, rather than exploding structs, lets Spark prune unused ones.
    team_rows = matches.selectExpr(
        "*", "explode(array(true, false)) AS is_home"
    ).selectExpr(
        *_SHARED_COLUMNS,
        "if(is_home, home_team, away_team) AS team",
        "if(is_home, home_team_id, away_team_id) AS team_id",
        "if(is_home, home_team_code, away_team_code) AS team_code",
        "if(is_home, away_team, home_team) AS opponent",
        "is_home",
        "if(is_home, home_goals, away_goals) AS goals_scored",
        "if(is_home, away_goals, home_goals) AS goals_conceded",
    )
    result = first_match(
        {"W": "goals_scored > goals_conceded", "L": "goals_scored < goals_conceded"},
        otherwise="D",
    )
    points = (
        f"CASE result WHEN 'W' THEN {WIN_POINTS} WHEN 'D' THEN {DRAW_POINTS} ELSE 0 END"
    )
    return team_rows.select("*", *named(result=result, points=points))


def with_team_pair(df: DataFrame) -> DataFrame:
    """Add `team_1` and `team_2`, the home and away team names in sorted order.

    If either name is null, the two columns are equal or null and do not form a valid pair.
    """
    return df.select(
        "*",
        *named(
            team_1="least(home_team, away_team)",
            team_2="greatest(home_team, away_team)",
        ),
    )


def head_to_head_matches(matches: DataFrame) -> DataFrame:
    """Add goals and win flags for `team_1` and `team_2` to silver matches. Shoot-out wins count."""
    return with_team_pair(matches).select(
        "*",
        *named(
            team_1_goals="if(home_team = team_1, home_goals, away_goals)",
            team_2_goals="if(home_team = team_2, home_goals, away_goals)",
            team_1_won="winning_side <=> if(home_team = team_1, 'home', 'away')",
            team_2_won="winning_side <=> if(home_team = team_2, 'home', 'away')",
        ),
    )
