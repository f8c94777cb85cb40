"""Match events prepared for team analysis: one row per event, with its year and 0/1 flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions import flag, named

# Inclusive thresholds for early and late events, in minutes of regulation time.
EARLY_GOAL_MINUTE = 15
EARLY_MINUTE = 30
LATE_MINUTE = 75

_IS_EARLY = f"minute_regulation <= {EARLY_MINUTE}"
_IS_LATE = f"minute_regulation >= {LATE_MINUTE}"

BOOKING_FLAGS = {
    "is_yellow_card": "yellow_card = 1",
    "is_red_card": "red_card = 1 OR second_yellow_card = 1",
    "is_direct_red": "red_card = 1",
    "is_indirect_red": "second_yellow_card = 1",
    "is_sending_off": "sending_off = 1",
    "is_early_booking": _IS_EARLY,
    "is_late_booking": _IS_LATE,
}


def goal_flags(goals: DataFrame) -> DataFrame:
    """Flag early goals. Own goals remain attributed to the team they were credited to."""
    return _add_flags(
        goals,
        ["minute_regulation", "own_goal", "penalty", "stage_name"],
        is_early_goal=f"minute_regulation <= {EARLY_GOAL_MINUTE}",
    )


def booking_flags(bookings: DataFrame) -> DataFrame:
    """Flag bookings by card type and timing. A second yellow also counts as a red card."""
    return _add_flags(
        bookings,
        [
            "minute_regulation",
            "yellow_card",
            "red_card",
            "second_yellow_card",
            "sending_off",
        ],
        **BOOKING_FLAGS,
    )


def substitution_flags(substitutions: DataFrame) -> DataFrame:
    """Flag substitutions by timing and direction."""
    return _add_flags(
        substitutions,
        ["minute_regulation"],
        is_early_sub=_IS_EARLY,
        is_late_sub=_IS_LATE,
        is_player_in="coming_on = 1",
        is_player_out="going_off = 1",
    )


def penalty_flags(kicks: DataFrame) -> DataFrame:
    """Flag shoot-out kicks as scored or missed. A null outcome counts as missed."""
    return _add_flags(
        kicks,
        ["tournament_name", "stage_name", "converted"],
        converted_clean="converted = 1",
        is_penalty_scored="converted = 1",
        is_penalty_missed="NOT converted <=> 1",
    )


def flag_totals(events: DataFrame) -> DataFrame:
    """Count total and flagged rows for each year and `is_` flag column."""
    flag_cols = [column for column in events.columns if column.startswith("is_")]
    sum_exprs = {name: f"sum({name})" for name in flag_cols}
    yearly_totals = events.groupBy("year").agg(
        *named(row_count="count(*)", **sum_exprs)
    )
    return yearly_totals.unpivot(
        ["year", "row_count"], flag_cols, "flag", "flagged"
    ).select("year", "flag", "row_count", "flagged")


def _add_flags(
    events: DataFrame, passthrough_cols: Sequence[str], **conditions: str
) -> DataFrame:
    return events.selectExpr(
        *(
            "key_id",
            "match_id",
            "team_id",
            "team_code",
            "team_name",
            "match_date",
            *passthrough_cols,
        ),
        "year(match_date) AS year",
        *(f"{flag(condition)} AS {name}" for name, condition in conditions.items()),
    )
