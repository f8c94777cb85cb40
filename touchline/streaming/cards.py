"""Streaming card counts per tournament and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.functions import named
from touchline.jobs.run import Run
from touchline.plans.team.flags import BOOKING_FLAGS
from touchline.storage.catalog import TableSpec
from touchline.streaming.repeats import deduplicate_stream
from touchline.streaming.runner import start_upserts

LIVE_CARDS = TableSpec(
    "team_cards_live",
    "gold",
    "Cards shown to each team in each tournament, by kind and timing.",
    keys=["tournament_id", "team_id"],
)

_CARD_COUNT_CONDITIONS = {
    "yellow_cards": BOOKING_FLAGS["is_yellow_card"],
    "red_cards": BOOKING_FLAGS["is_red_card"],
    "early_fouls": BOOKING_FLAGS["is_early_booking"],
    "late_fouls": BOOKING_FLAGS["is_late_booking"],
}


def start_team_cards(
    run: Run, bookings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count cards per tournament and team, dropping duplicate bookings however late they arrive."""
    cards_df = bookings.select(
        "key_id", *LIVE_CARDS.keys, *named(**_CARD_COUNT_CONDITIONS)
    )
    totals_df = (
        deduplicate_stream(cards_df, "key_id")
        .groupBy(*LIVE_CARDS.keys)
        .agg(
            *named(
                total_fouls="count(*)",
                **{name: f"count_if({name})" for name in _CARD_COUNT_CONDITIONS},
            )
        )
    )
    return start_upserts(run, LIVE_CARDS, totals_df, interval)
