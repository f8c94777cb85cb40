"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.support import (
    MALFORMED_LINE,
    INGESTED_AT,
    append_source_file,
    csv_line,
    date_from_offset,
    make_delivery,
    match,
    make_next_run,
    generate_matches,
    table,
    to_sorted_tuples,
)
from touchline.jobs.match import ingest_bronze
from touchline.jobs.outcome import train_model
from touchline.jobs.run import Run
from touchline.model import dataset
from touchline.model.forest import ForestSettings
from touchline.plans.match.form import current_form
from touchline.plans.match.perspectives import team_matches
from touchline.plans.match.silver import current_matches
from touchline.session import materialize
from touchline.sources import match_lines
from touchline.sources.tables import read_table_stream
from touchline.storage.increments import AppendTable
from touchline.streaming import cards, matches, requests
from touchline.streaming.repeats import deduplicate_stream


@pytest.fixture
def feed(spark, run, tmp_path):
    """Return a function that appends source files and restarts a stream, one file per batch."""

    def run_stream(start_query, source, *files):
        for rows in files:
            append_source_file(tmp_path, source, rows)
        stream_df = read_table_stream(spark, str(tmp_path), source, batch_bytes=1)
        start_query(make_next_run(run), stream_df).awaitTermination()

    return run_stream


@pytest.fixture
def feed_and_crash(feed, monkeypatch):
    """Like `feed`, but the stream fails right after its first write, before the batch commits."""
    append_once = AppendTable.append_once

    def append_then_fail(*args):
        append_once(*args)
        raise RuntimeError("stopped")

    def run_failing_stream(*args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "append_once", append_then_fail)
            feed(*args)

    return run_failing_stream


def test_each_line_is_ingested_exactly_once(run, feed, feed_and_crash):
    stream = (matches.start_bronze_ingest, "match_csv_lines")
    valid_line = csv_line(match("M1", "A", "B", on=3))
    feed(
        *stream,
        make_delivery([valid_line, valid_line, ""], "a.csv"),
        make_delivery([], "only_header.csv"),
    )
    feed_and_crash(
        *stream,
        make_delivery([csv_line(match("M2", "A", "B", on=9)), MALFORMED_LINE], "b.csv"),
    )
    feed(*stream, make_delivery([MALFORMED_LINE], "c.csv"))
    assert to_sorted_tuples(matches.build_ingest_report(run)) == [
        ("a.csv", 2, 0, date_from_offset(3), date_from_offset(3)),
        ("b.csv", 1, 1, date_from_offset(9), date_from_offset(9)),
        ("c.csv", 0, 1, None, None),
    ]


def test_batch_and_streaming_ingest_parse_each_line_once(spark, run, feed, monkeypatch):
    parse_lines = match_lines.parse_lines
    parse_count = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda: parse_count.add(1) is None, "boolean").asNondeterministic()
    for module in (match_lines, matches):
        monkeypatch.setattr(
            module, "parse_lines", lambda df: parse_lines(df).filter(count_udf())
        )
    lines = make_delivery([csv_line(match("M1", "A", "B")), MALFORMED_LINE])
    ingest_bronze(run, table(spark, "match_csv_lines", lines))
    assert parse_count.value == 2
    feed(matches.start_bronze_ingest, "match_csv_lines", lines)
    assert parse_count.value == 4


def test_stale_version_never_overwrites_or_undeletes_match(run, feed, feed_and_crash):
    stream = (matches.start_silver_upsert, "match_records")
    feed(
        *stream,
        [match("kept", "A", "B", 2, 0, loaded=5), match("gone", "A", "B", loaded=1)],
    )
    feed_and_crash(
        *stream, [match("gone", "A", "B", 99, 0, loaded=5), match("new", "A", "C")]
    )
    feed(
        *stream,
        [match("kept", "A", "B", 0, 7, loaded=4), match("gone", "A", "B", loaded=4)],
    )
    live_df = run.catalog.read(matches.LIVE_SILVER.name)
    assert to_sorted_tuples(live_df, "match_id", "winner") == [
        ("kept", "A"),
        ("new", "Draw"),
    ]


def test_corrections_update_form_for_all_affected_teams(
    spark, run, feed, feed_and_crash
):
    stream = (matches.start_team_form, "match_records")
    initial_records = [
        *generate_matches(40),
        match("typo", "T1", "Misnamed", on=90),
        match("void", "T0", "T2", on=91),
    ]
    corrections = [
        match("typo", "T1", "T3", 0, 1, on=90, loaded=1),
        match("void", "T0", "T2", None, None, on=91, loaded=1),
    ]
    late_records = [match("late", "T4", "T5", 3, 0, on=-5), *initial_records[:5]]
    feed(*stream, initial_records)
    feed_and_crash(*stream, corrections)
    feed(*stream, late_records)

    all_matches_df = current_matches(
        table(spark, "match_records", initial_records + corrections + late_records)
    )
    live_rows = to_sorted_tuples(run.catalog.read(matches.LIVE_FORM.name))
    assert live_rows == to_sorted_tuples(current_form(team_matches(all_matches_df)))
    assert "Misnamed" not in [row[0] for row in live_rows]


def test_late_duplicate_bookings_are_counted_once(run, feed, feed_and_crash):
    stream = (cards.start_team_cards, "bookings")
    bookings = [
        {
            "key_id": n,
            "team_id": "T" if n < 8 else None,
            "yellow_card": n % 2,
            "red_card": n // 9,
        }
        for n in range(10)
    ]
    feed(*stream, bookings[:6])
    feed_and_crash(*stream, bookings[4:9] * 2)
    feed(*stream, random.Random(1).sample(bookings, 10))
    live_df = run.catalog.read(cards.LIVE_CARDS.name)
    columns = ("team_id", "total_fouls", "yellow_cards", "red_cards")
    assert to_sorted_tuples(live_df, *columns) == [(None, 2, 1, 1), ("T", 8, 4, 0)]


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    append_source_file(tmp_path, "bookings", [{"key_id": n % 3} for n in range(30_000)])
    query = (
        deduplicate_stream(
            read_table_stream(spark, str(tmp_path), "bookings").select("key_id"),
            "key_id",
        )
        .writeStream.trigger(availableNow=True)
        .start(str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 30
    )


def test_late_requests_update_their_event_time_window(run, feed):
    def make_request(request_id, minutes, payload):
        requested_at = INGESTED_AT + timedelta(minutes=minutes)
        return {
            "request_id": request_id,
            "requested_at": requested_at,
            "payload": payload,
        }

    stream = (requests.start_request_usage, "scoring_requests")
    two_records = '{"dataframe_records": [{}, 5]}'
    feed(
        *stream,
        [
            make_request(1, 0, two_records),
            make_request(2, 60, None),
            make_request(3, 9000, two_records),
        ],
    )
    feed(*stream, [make_request(4, 59, two_records), make_request(1, 0, two_records)])
    live_df = run.catalog.read(requests.LIVE_USAGE.name)
    assert [row[2:] for row in to_sorted_tuples(live_df)] == [
        (2, 0, 4),
        (1, 1, 0),
        (1, 0, 2),
    ]


def test_restart_fails_if_checkpoint_is_lost_after_first_batch(run, feed, monkeypatch):
    stream = (matches.start_bronze_ingest, "match_csv_lines")
    feed(*stream, make_delivery([csv_line(match("M1", "A", "B"))]))
    original_folder = Run.folder
    monkeypatch.setattr(
        Run, "folder", lambda *args: original_folder(*args).replace("/_check", "/_new")
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        feed(*stream, make_delivery([csv_line(match("M2", "A", "B"))], "b.csv"))
    assert run.catalog.read(matches.LIVE_BRONZE.name).count() == 1


def test_single_match_batch_prunes_unrelated_team_partitions(spark, run, feed):
    stream = (matches.start_team_form, "match_records")
    first_batch = generate_matches(120, teams=40)
    second_batch = [match("new", "T1", "T2", 1, 0, on=99)]
    feed(*stream, first_batch)
    results_df = run.catalog.read(f"{matches.FORM_RESULTS.name}_changes")
    required_partitions = {
        f"_bucket={row._bucket}"
        for row in results_df.filter("team IN ('T1', 'T2')").collect()
    }
    files = Path(run.folder("silver", matches.FORM_RESULTS.name)).glob(
        "*/_bucket=*/*.parquet"
    )
    unrelated_files = [
        file for file in files if file.parent.name not in required_partitions
    ]
    assert len(unrelated_files) > 10
    for file in unrelated_files:
        # Corrupt the file so that the batch fails if its partition is not pruned.
        file.write_bytes(b"not parquet")
    feed(*stream, second_batch)
    all_matches_df = current_matches(
        table(spark, "match_records", first_batch + second_batch)
    )
    live_df = run.catalog.read(matches.LIVE_FORM.name)
    assert to_sorted_tuples(live_df) == to_sorted_tuples(
        current_form(team_matches(all_matches_df))
    )


def test_each_request_is_scored_exactly_once_across_restarts(
    spark, run, feed, feed_and_crash
):
    matches_df = current_matches(table(spark, "match_records", generate_matches(40)))
    labelled_df = materialize(dataset.training_set(dataset.match_features(matches_df)))
    train_model(run, labelled_df, ForestSettings(trees=3))
    payload = json.dumps({"dataframe_records": [dict.fromkeys(dataset.FEATURES, 1)]})
    request_rows = [
        {"request_id": n, "requested_at": INGESTED_AT, "payload": payload}
        for n in range(6)
    ]
    stream = (requests.start_request_scoring, "scoring_requests")
    feed(*stream, request_rows[:2])
    feed_and_crash(*stream, request_rows[1:4])
    feed(*stream, request_rows)
    live_df = run.catalog.read(requests.LIVE_INFERENCE_LOG.name)
    assert to_sorted_tuples(live_df, "request_id", "status") == [
        (n, "scored") for n in range(6)
    ]
