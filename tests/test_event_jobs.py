"""End-to-end tests for the team and player jobs, from CSV ingestion to catalog publishing."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    append_source_file,
    index_by_key,
    date_from_offset,
    make_next_run,
    table,
    to_sorted_tuples,
)
from touchline.jobs import player, team
from touchline.jobs.csv_ingest import (
    profile_bronze_columns,
    get_file_schema,
    ingest_sources,
)
from touchline.jobs.run import Run, run_stages
from touchline.queries.players import run_player_pipeline

# Covers the main columns of every source; each source uses only the columns in its schema.
BASE_EVENT = {
    **dict.fromkeys(
        ["goal_id", "booking_id", "substitution_id", "penalty_kick_id"], "E1"
    ),
    **dict.fromkeys(["key_id", "yellow_card", "coming_on", "converted", "female"], 1),
    "tournament_id": "C-1",
    "match_id": "M1",
    "match_date": date_from_offset(0),
    "team_name": "Ørv",
    "player_id": "P1",
    "family_name": "O'Hal",
    "given_name": "not applicable",
    "position_name": "forward",
}


def write_csv(
    folder: Path, source: str, rows: list[dict], header: list[str] | None = None
) -> None:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return "" if value is None else str(value)

    columns = get_file_schema(source).names
    lines = [
        header or columns,
        *([format_field(row.get(name)) for name in columns] for row in rows),
    ]
    content = "".join(",".join(line) + "\n" for line in lines)
    (folder / f"{source}.csv").write_text(content, encoding="utf-8")


@pytest.fixture
def landing(tmp_path) -> str:
    for source in {*team.SOURCES, *player.SOURCES}:
        write_csv(tmp_path, source, [BASE_EVENT])
    return str(tmp_path)


@pytest.mark.parametrize("multiline", [False, True])
def test_bronze_matches_source(spark, run, tmp_path, multiline):
    names = [
        "  padded ",
        'a "nickname", quoted',
        "back\\slash\\",
        "Łukš",
        " ",
        None,
        "Łukš",
    ]
    names += ["two\nlines"] if multiline else []
    rows = [
        {"key_id": 2**40, "family_name": name, "birth_date": date_from_offset(-40_000)}
        for name in names
    ]
    write_csv(tmp_path, "players", [{**row, "given_name": ""} for row in rows])
    for _ in range(2):
        ingest_sources(run, "bronze", str(tmp_path), ["players"], multiline)
        assert to_sorted_tuples(run.reader("bronze")("players")) == to_sorted_tuples(
            table(spark, "players", rows)
        )

    profile = (
        profile_bronze_columns(run, ["players"])
        .filter("column_name = 'family_name'")
        .first()
    )
    assert profile[2:] == (
        len(names),
        len(names) - 1,
        sum(len(name or "") for name in names),
    )


def test_rejects_file_with_mismatched_header(run, tmp_path):
    write_csv(tmp_path, "squads", [BASE_EVENT])
    ingest_sources(run, "bronze", str(tmp_path), ["squads"])
    first, second, third, *rest = get_file_schema("squads").names
    write_csv(
        tmp_path,
        "squads",
        [BASE_EVENT, BASE_EVENT],
        header=[first, third, second, *rest],
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        ingest_sources(run, "bronze", str(tmp_path), ["squads"])
    assert run.reader("bronze")("squads").count() == 1


@pytest.mark.parametrize(
    "damage",
    [("2000-01-01", "03/02/1990"), (",1,", ",yes,"), ('"O\'Hal"', "Smith, Jr")],
)
def test_rejects_file_with_malformed_record(run, tmp_path, damage):
    write_csv(tmp_path, "players", [{**BASE_EVENT, "birth_date": date_from_offset(0)}])
    ingest_sources(run, "bronze", str(tmp_path), ["players"])
    # Corrupt the record with an invalid date, an invalid integer or an extra field.
    csv_path = tmp_path / "players.csv"
    csv_path.write_text(csv_path.read_text().replace(*damage))
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ingest_sources(run, "bronze", str(tmp_path), ["players"])
    assert to_sorted_tuples(
        run.reader("bronze")("players"), "birth_date", "female"
    ) == [(date_from_offset(0), 1)]


def test_team_stages_publish_seven_scorecards(run, landing):
    statuses = run_stages(run, team.stages(landing))
    assert [(status.status, status.rows_out) for status in statuses] == [
        ("SUCCESS", 6),
        ("SUCCESS", 4),
        ("SUCCESS", 7),
    ]
    assert statuses[-1].details["tables"] == sorted(team.GOLD)
    scorecard_df = run.catalog.read("team_penalty_year")
    assert to_sorted_tuples(scorecard_df, "year", "clinical_score", "rank") == [
        (2000, 7.0, 1)
    ]


def test_player_tables_are_published_only_if_quality_gate_passes(spark, run, landing):
    statuses = run_stages(run, player.build_stages(landing))
    assert all(status.succeeded for status in statuses)
    assert set(statuses[1].details["position_coverage"].values()) == {100.0}
    assert len(run.catalog.names()) == 11
    careers_df = run.catalog.read(player.CAREERS.name)
    columns = (
        "player_name",
        "gender",
        "position_name",
        "career_goals",
        "career_subs_off",
    )
    assert to_sorted_tuples(careers_df, *columns) == [
        ("O'Hal", "Female", "forward", 1, 0)
    ]

    def read_with_null_scorer(source):
        invalid_rows = [{**BASE_EVENT, "player_id": None}] if source == "goals" else []
        return table(spark, source, [BASE_EVENT, *invalid_rows])

    failed_result = player.load_silver(make_next_run(run), read_with_null_scorer)
    assert failed_result.violations == [
        "goals_per_tournament.null_player_id: 1",
        "total_goals.null_player_id: 1",
    ]
    assert run.reader("silver")("total_goals").count() == 2
    assert run.catalog.read("total_goals").count() == 1
    assert run.catalog.properties_of("total_goals")["run_id"] == run.run_id


FAULTY_EVENTS = [
    BASE_EVENT,
    BASE_EVENT,
    {**BASE_EVENT, "key_id": 2, "family_name": "O'HAL", "team_name": " Ørv "},
    {**BASE_EVENT, "key_id": 3, "player_id": None},
]


@pytest.mark.parametrize("with_kicks", [True, False])
def test_pipeline_publishes_repaired_events_if_quality_gate_passes(
    spark, tmp_path, with_kicks
):
    for source in ("goals", "bookings", "substitutions"):
        append_source_file(tmp_path, source, FAULTY_EVENTS)
    append_source_file(
        tmp_path, "penalty_kicks", FAULTY_EVENTS if with_kicks else FAULTY_EVENTS[3:]
    )
    for source in ("players", "squads", "match_records"):
        append_source_file(tmp_path, source, [BASE_EVENT])
    report = index_by_key(run_player_pipeline(spark, str(tmp_path)), "dataset")
    penalty_metrics = (1, 2, 0) if with_kicks else (0, 0, 1)
    gold_metrics = (1, 2, None) if with_kicks else (None, None, None)
    expected = dict.fromkeys(
        ["top_scorers", "career_summary"], ("gold", *gold_metrics, with_kicks)
    )
    for event_type in ("goals", "bookings", "subs", "penalties"):
        silver_row = (
            "silver",
            *(penalty_metrics if event_type == "penalties" else (1, 2, 0)),
            with_kicks,
        )
        expected |= {
            f"total_{event_type}": silver_row,
            f"{event_type}_per_tournament": silver_row,
        }
    assert {name: row[1:] for name, row in report.items()} == expected


def test_interrupted_repair_run_resumes_without_duplicating_rows(
    spark, run, monkeypatch
):
    def read_source(name):
        return table(
            spark,
            name,
            FAULTY_EVENTS if name in player.ALL_TIME_DATASETS else [BASE_EVENT],
        )

    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(player, "_gate", None)
        run_stages(run, player.build_repair_stages(read_source))
    assert run.catalog.names() == []
    statuses = run_stages(
        Run(spark, run.config, run.run_id), player.build_repair_stages(read_source)
    )
    assert (
        all(status.succeeded for status in statuses)
        and statuses[0].details["quarantined"] == 4
    )
    assert run.dataset("repaired", "goals").versions.count() == 1
    assert to_sorted_tuples(
        run.catalog.read("total_goals"), "family_name", "num_goals"
    ) == [("O'Hal", 2)]
