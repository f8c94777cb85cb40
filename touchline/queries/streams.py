"""Queries that run each streaming job over all available input and read its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.run import Run
from touchline.model.scoring import RESPONSE_COLUMNS
from touchline.queries.inputs import create_run_with_model
from touchline.sources.tables import read_table_stream
from touchline.streaming import cards, matches, requests


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw CSV lines into bronze and quarantine, and return both row counts per file."""
    run = Run.scratch(spark)
    lines = read_table_stream(spark, data_dir, "match_csv_lines")
    matches.start_bronze_ingest(run, lines).awaitTermination()
    return matches.build_ingest_report(run)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of match versions into the live silver table and return its matches."""
    run = Run.scratch(spark)
    records = read_table_stream(spark, data_dir, "match_records")
    matches.start_silver_upsert(run, records).awaitTermination()
    return run.catalog.read(matches.LIVE_SILVER.name).select(
        *(
            "match_id",
            "match_date",
            "home_team",
            "away_team",
            "home_goals",
            "away_goals",
        ),
        *("ingested_at", "winner", "match_outcome"),
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results and corrections, and return every team's current form."""
    run = Run.scratch(spark)
    matches.start_team_form(
        run, read_table_stream(spark, data_dir, "match_records")
    ).awaitTermination()
    return run.catalog.read(matches.LIVE_FORM.name)


def stream_team_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bookings and return card counts per tournament and team."""
    run = Run.scratch(spark)
    cards.start_team_cards(
        run, read_table_stream(spark, data_dir, "bookings")
    ).awaitTermination()
    return run.catalog.read(cards.LIVE_CARDS.name)


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with a registered model and return the inference log."""
    run, version = create_run_with_model(spark, data_dir)
    scoring_requests = read_table_stream(spark, data_dir, "scoring_requests")
    requests.start_request_scoring(run, scoring_requests, version).awaitTermination()
    return run.catalog.read(requests.LIVE_INFERENCE_LOG.name).select(*RESPONSE_COLUMNS)


def stream_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scoring requests and return hourly model usage per caller."""
    run = Run.scratch(spark)
    scoring_requests = read_table_stream(spark, data_dir, "scoring_requests")
    requests.start_request_usage(run, scoring_requests).awaitTermination()
    return run.catalog.read(requests.LIVE_USAGE.name)
