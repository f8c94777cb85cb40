"""Streaming inference for prediction requests, and usage metrics per caller."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.functions import named, utc_hour
from touchline.jobs.outcome import INFERENCE_LOG, get_model_registry
from touchline.jobs.run import Run
from touchline.model.scoring import answers
from touchline.sources.requests import parse_records
from touchline.storage.catalog import TableSpec
from touchline.streaming.repeats import deduplicate_stream
from touchline.streaming.runner import start, start_upserts

LIVE_INFERENCE_LOG = replace(INFERENCE_LOG, name="inference_log_live")
LIVE_USAGE = TableSpec(
    "model_usage_live",
    "monitoring",
    "Requests and records that each caller sent to the outcome model, per UTC hour.",
    keys=["hour_start", "caller"],
)


def start_request_scoring(
    run: Run,
    requests: DataFrame,
    model_version: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests and log one response each, using `model_version` (the latest by default)."""
    model_version = get_model_registry(run).versions.get(model_version).number
    model = get_model_registry(run).load(model_version)
    # Extract features first to avoid shuffling the raw payloads.
    parsed_df = deduplicate_stream(
        parse_records(requests, model.features), "request_id"
    )
    responses_df = answers(parsed_df, model, model_version)
    log_table = run.append_table(LIVE_INFERENCE_LOG, responses_df.schema)
    return start(run, LIVE_INFERENCE_LOG, responses_df, log_table.append_once, interval)


def start_request_usage(
    run: Run, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count requests, malformed requests and records per caller and hour, after deduplication."""
    # Compute record counts first to avoid shuffling the payloads.
    request_sizes_df = parse_records(requests).select(
        "request_id",
        "caller",
        *named(hour_start=utc_hour("requested_at"), size="array_size(records)"),
    )
    usage_df = (
        deduplicate_stream(request_sizes_df, "request_id")
        .groupBy(*LIVE_USAGE.keys)
        .agg(
            *named(
                requests="count(*)",
                malformed_requests="count_if(size IS NULL)",
                records="coalesce(sum(size), 0)",
            )
        )
    )
    return start_upserts(run, LIVE_USAGE, usage_df, interval)
