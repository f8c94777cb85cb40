"""Test that player jobs do not broadcast player-level tables, keeping them off the driver."""

from __future__ import annotations

from tests.support import append_source_file, get_physical_plan
from tests.test_event_jobs import BASE_EVENT
from touchline.jobs import player
from touchline.sources.tables import make_table_reader
from touchline.storage import datasets


def test_genders_and_positions_are_not_broadcast(spark, run, tmp_path, monkeypatch):
    for source in player.SOURCES:
        append_source_file(tmp_path, source, [BASE_EVENT])
    written_dfs, add_files = [], datasets.add_files

    def add_files_spy(session, df, location):
        written_dfs.append(df)
        return add_files(session, df, location)

    monkeypatch.setattr(datasets, "add_files", add_files_spy)
    counts = player.write_player_totals(run, make_table_reader(spark, str(tmp_path)))
    assert list(counts.values()) == [1] * 8 == [1] * len(written_dfs)
    assert not any("Broadcast" in get_physical_plan(df) for df in written_dfs)
