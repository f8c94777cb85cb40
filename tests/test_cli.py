"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    HEADER,
    append_source_file,
    csv_line,
    generate_matches,
    to_sorted_tuples,
)
from touchline.cli import main
from touchline.jobs.match_tables import GOLD
from touchline.queries.catalogue import QUERIES


@pytest.fixture
def job(run, capsys):
    """Provide a function that runs a job command and returns its exit code and parsed JSON output."""

    def run_command(*args):
        options = ["--root", run.config.root, "--schema", run.config.schema]
        exit_code = main([*map(str, args), *options])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_matches_command_loads_files_and_exits_nonzero_on_failure(job, tmp_path):
    source = tmp_path / "results.csv"
    source.write_text("\n".join([HEADER, *map(csv_line, generate_matches(3))]))
    exit_code, statuses = job("matches", source)
    assert exit_code == 1
    assert [status["status"] for status in statuses] == ["FAILED", "SKIPPED", "SKIPPED"]

    exit_code, (silver,) = job("matches", source, "--only", "silver")
    assert (exit_code, silver["stage"], silver["rows_out"]) == (0, "silver", 3)


def test_deliver_command_adds_to_loaded_matches(job, tmp_path):
    lines = list(map(csv_line, generate_matches(5)))
    for name, batch in (("first.csv", lines[:3]), ("second.csv", lines[2:])):
        (tmp_path / name).write_text("\n".join([HEADER, *batch]))
    job("matches", tmp_path / "first.csv")
    exit_code, (status,) = job("deliver", tmp_path / "second.csv")
    assert (exit_code, status["details"]["changes"]["matches_silver"]["inserted"]) == (
        0,
        5,
    )


def test_restore_command_rolls_back_gold_table(spark, run, job):
    for row_count in (1, 2):
        run.table(GOLD["era_trends"]).overwrite(spark.range(row_count))
    assert job("restore", "era_trends", 9) == (1, [])
    assert job("restore", "era_trends", 1)[0] == 0
    history = [
        (entry["operation"], entry["rows"]) for entry in job("history", "era_trends")[1]
    ]
    assert history == [("restore", 1), ("full", 2), ("full", 1)]


def test_stream_command_processes_available_data_and_stops(run, job, tmp_path):
    append_source_file(tmp_path, "bookings", [{"key_id": 1, "team_id": "T"}])
    assert job("stream", "cards", tmp_path)[0] == 0
    assert to_sorted_tuples(
        run.catalog.read("team_cards_live"), "team_id", "total_fouls"
    ) == [("T", 1)]


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)

    append_source_file(tmp_path, "match_records", generate_matches(4))
    output = str(tmp_path / "out")
    assert main(["query", "team_matches", str(tmp_path), "--output", output]) == 0
    assert spark.read.parquet(output).count() == 8
