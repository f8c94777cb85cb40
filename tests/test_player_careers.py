"""Test that career summaries join player-level tables without broadcasting them."""

from __future__ import annotations

from tests.support import append_source_file, get_physical_plan, to_sorted_tuples
from tests.test_event_jobs import BASE_EVENT
from touchline.plans.player import totals
from touchline.sources.tables import make_table_reader


def test_scorer_careers_does_not_broadcast_totals_or_positions(spark, tmp_path):
    for source in (*totals.EVENT_KINDS, "squads"):
        append_source_file(tmp_path, source, [BASE_EVENT])
    read_table = make_table_reader(spark, str(tmp_path))

    def get_all_time_totals(kind):
        return totals.aggregate_all_time(read_table(kind), kind).selectExpr(
            "*", "'Female' AS gender"
        )

    careers_df = totals.scorer_careers(get_all_time_totals, read_table("squads"))
    assert "Broadcast" not in get_physical_plan(careers_df)
    assert to_sorted_tuples(careers_df, "position_name", "career_bookings") == [
        ("forward", 1)
    ]
