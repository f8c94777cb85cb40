"""Explicit schemas for all sources, with columns in file order."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def _parse_schema(*ddl_fragments: str) -> StructType:
    """Parse comma-separated 'name type' pairs into a schema without requiring a SparkSession."""
    column_defs = (column.split() for column in ",".join(ddl_fragments).split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in column_defs]
    )


_MATCH_DDL = """
    key_id bigint, tournament_id string, tournament_name string, match_id string,
    match_name string, stage_name string, group_name string,
    group_stage string, knockout_stage string, replayed string, replay string,
    match_date date, match_time string,
    stadium_id string, stadium_name string, city_name string, country_name string,
    home_team_id string, home_team_name string, home_team_code string,
    away_team_id string, away_team_name string, away_team_code string,
    score string, home_team_score int, away_team_score int,
    home_team_score_margin int, away_team_score_margin int, extra_time int, penalty_shootout int,
    score_penalties string, home_team_score_penalties int, away_team_score_penalties int,
    result string, home_team_win int, away_team_win int, draw int
"""
_PLAYER_IN_MATCH_DDL = """
    tournament_id string, tournament_name string, match_id string, match_name string,
    match_date date, stage_name string, group_name string,
    team_id string, team_name string, team_code string, home_team int, away_team int,
    player_id string, family_name string, given_name string, shirt_number int
"""
_MINUTE_DDL = "minute_label string, minute_regulation int, minute_stoppage int, match_period string"

MATCH_FILE_SCHEMA = _parse_schema(_MATCH_DDL)

SCHEMAS = {
    "match_records": _parse_schema(
        _MATCH_DDL, "ingested_at timestamp, batch_id string, source_file string"
    ),
    "match_csv_lines": _parse_schema(
        "line_id bigint, source_file string, line_no int, delivered_at timestamp, line_text string"
    ),
    "goals": _parse_schema(
        "key_id bigint, goal_id string",
        _PLAYER_IN_MATCH_DDL,
        "player_team_id string, player_team_name string, player_team_code string",
        _MINUTE_DDL,
        "own_goal int, penalty int",
    ),
    "bookings": _parse_schema(
        "key_id bigint, booking_id string",
        _PLAYER_IN_MATCH_DDL,
        _MINUTE_DDL,
        "yellow_card int, red_card int, second_yellow_card int, sending_off int",
    ),
    "substitutions": _parse_schema(
        "key_id bigint, substitution_id string",
        _PLAYER_IN_MATCH_DDL,
        _MINUTE_DDL,
        "going_off int, coming_on int",
    ),
    "penalty_kicks": _parse_schema(
        "key_id bigint, penalty_kick_id string", _PLAYER_IN_MATCH_DDL, "converted int"
    ),
    "player_appearances": _parse_schema(
        "key_id bigint",
        _PLAYER_IN_MATCH_DDL,
        "position_name string, position_code string, starter int, substitute int",
    ),
    "squads": _parse_schema(
        "key_id bigint, tournament_id string, tournament_name string",
        "team_id string, team_name string, team_code string",
        "player_id string, family_name string, given_name string, shirt_number int",
        "position_name string, position_code string",
    ),
    "players": _parse_schema(
        "key_id bigint, player_id string, family_name string, given_name string, birth_date date",
        "female int, goal_keeper int, defender int, midfielder int, forward int",
        "count_tournaments int, list_tournaments string",
    ),
    "teams": _parse_schema(
        "key_id bigint, team_id string, team_name string, team_code string",
        "mens_team int, womens_team int, federation_name string, region_name string",
        "confederation_id string, confederation_name string, confederation_code string",
        "mens_team_wikipedia_link string, womens_team_wikipedia_link string",
        "federation_wikipedia_link string",
    ),
    "fixtures": _parse_schema(
        "fixture_id bigint, fixture_date date, home_team_name string, away_team_name string"
    ),
    "scoring_requests": _parse_schema(
        "request_id bigint, requested_at timestamp, caller string, payload string"
    ),
}
