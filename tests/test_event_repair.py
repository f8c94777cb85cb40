"""Test that event repair shuffles only the rows that may need repair."""

from __future__ import annotations

from tests.support import (
    append_source_file,
    measure_shuffle_bytes,
    generate_incompressible_text,
    to_sorted_tuples,
)
from tests.test_event_jobs import BASE_EVENT
from touchline.plans.player import repair
from touchline.session import materialize
from touchline.sources.tables import make_table_reader

PADDING_LENGTH = 20_000


def test_valid_events_are_not_shuffled(spark, tmp_path):
    goals = [
        {
            **BASE_EVENT,
            "key_id": n,
            "player_id": f"P{n // 2}",
            "match_name": generate_incompressible_text(n, PADDING_LENGTH),
        }
        for n in range(100)
    ]
    goals[2]["family_name"], goals[4]["given_name"], goals[6]["team_name"] = (
        "O'HAL",
        None,
        " Ørv",
    )
    append_source_file(tmp_path, "goals", goals)
    append_source_file(tmp_path, "goals", [goals[2], goals[8]])
    append_source_file(tmp_path, "players", [{"key_id": 1, "player_id": "P0"}])
    read_source = make_table_reader(spark, str(tmp_path))
    names_df = materialize(
        repair.resolve_player_names([read_source("goals")], read_source("players"))
    )
    repaired_df = repair.repaired_events(read_source("goals"), names_df)

    assert measure_shuffle_bytes(spark, repaired_df.collect) < 30 * PADDING_LENGTH
    assert repaired_df.columns == [*read_source("goals").columns, "status"]
    assert to_sorted_tuples(
        repaired_df, "key_id", "team_name", "family_name", "given_name", "status"
    ) == [
        (
            *(n, "Ørv"),
            *((None, None) if n < 2 else ("O'Hal", "not applicable")),
            "repaired" if n in (0, 1, 2, 4, 6) else "unchanged",
        )
        for n in range(100)
    ]
