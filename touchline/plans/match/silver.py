"""Cleanse and deduplicate bronze match versions into one silver row per match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions import first_match, named
from touchline.operators.latest import latest_in_place, latest_per_key

MAX_GOALS = 20
NO_WINNER = "Draw"

IS_VALID = f"""coalesce(
    match_id IS NOT NULL AND match_date IS NOT NULL AND home_team <> away_team
    AND home_goals BETWEEN 0 AND {MAX_GOALS} AND away_goals BETWEEN 0 AND {MAX_GOALS},
    false)"""

# Silver columns used for joins and home/away aggregations, not intended for consumers.
LINK_COLUMNS = ("tournament_id", "home_team_id", "away_team_id", "winning_side")


def standardize(bronze_df: DataFrame, sequence: str | None = None) -> DataFrame:
    """Map bronze columns to their silver names and trim string values, keeping every row.

    `sequence` breaks ties between versions with the same ingestion time. It defaults to `line_id`
    if that column exists, and otherwise to the source row number, `key_id`.
    """
    sequence = sequence or ("line_id" if "line_id" in bronze_df.columns else "key_id")
    return bronze_df.selectExpr(
        "trim(match_id) AS match_id",
        "trim(tournament_id) AS tournament_id",
        "trim(tournament_name) AS tournament_name",
        "match_date",
        "trim(stage_name) AS stage_name",
        "trim(stadium_name) AS stadium_name",
        "trim(city_name) AS city_name",
        "trim(country_name) AS country_name",
        "trim(home_team_id) AS home_team_id",
        "trim(home_team_name) AS home_team",
        "trim(home_team_code) AS home_team_code",
        "trim(away_team_id) AS away_team_id",
        "trim(away_team_name) AS away_team",
        "trim(away_team_code) AS away_team_code",
        "home_team_score AS home_goals",
        "away_team_score AS away_goals",
        "extra_time",
        "penalty_shootout",
        "home_team_score_penalties AS home_penalties",
        "away_team_score_penalties AS away_penalties",
        "ingested_at",
        "trim(batch_id) AS batch_id",
        f"{sequence} AS sequence",
    )


def with_result(versions: DataFrame) -> DataFrame:
    """Add result columns, including the winner, outcome and goal difference.

    `match_outcome` uses goals only, so a shoot-out counts as a draw. `winner` uses the shoot-out
    scores when both are present and differ. If a score is null, neither side wins on goals.
    """
    winning_side = """CASE
        WHEN penalty_shootout = 1 AND home_penalties <> away_penalties
            THEN if(home_penalties > away_penalties, 'home', 'away')
        WHEN home_goals <> away_goals THEN if(home_goals > away_goals, 'home', 'away')
    END"""
    results_df = versions.select(
        "*",
        *named(
            winning_side=winning_side,
            winner="CASE winning_side WHEN 'home' THEN home_team WHEN 'away' THEN away_team"
            f" ELSE '{NO_WINNER}' END",
            match_outcome=first_match(
                {
                    "home_win": "home_goals > away_goals",
                    "away_win": "home_goals < away_goals",
                },
                otherwise="draw",
            ),
            goal_difference="try_cast(abs(bigint(home_goals) - away_goals) AS int)",
            decided_by_penalties="penalty_shootout <=> 1",
            total_goals="try_add(home_goals, away_goals)",
        ),
    )
    return results_df.withColumns(
        {
            name: expr(f"coalesce({name}, 0)")
            for name in ("home_penalties", "away_penalties")
        }
    )


def latest_versions(versions: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the latest standardized version of each match, valid or not, with result columns."""
    deduplicate = latest_in_place if in_place else latest_per_key
    latest_df = deduplicate(
        versions, ["match_id"], newest_by=["ingested_at", "sequence"]
    )
    return with_result(latest_df.drop("sequence"))


def current_matches(
    bronze_df: DataFrame, sequence: str | None = None, in_place: bool = False
) -> DataFrame:
    """Build the silver rows by keeping each match's latest version if it is valid.

    A valid match has an id, a date, two different teams and in-range scores. Validation runs after
    deduplication, so an invalid correction drops the match instead of falling back to the version
    it was meant to replace.

    `in_place` returns the same rows using more scans and a much smaller shuffle, which is
    worthwhile when all columns are about to be written.
    """
    keyed_df = standardize(bronze_df, sequence).filter("match_id IS NOT NULL")
    return latest_versions(keyed_df, in_place).filter(IS_VALID)
