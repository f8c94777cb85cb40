"""Apply incremental deliveries to the match history and report the resulting changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.jobs.match import GOLD_PLANS, create_views
from touchline.jobs.match_tables import BRONZE, GOLD, QUARANTINE, SILVER
from touchline.jobs.run import Run, StageStatus, format_failed_checks
from touchline.operators.sieve import split_by_bloom_filter
from touchline.plans.match import quality
from touchline.plans.match.silver import LINK_COLUMNS, current_matches
from touchline.session import materialize, parallel_map, run_concurrently
from touchline.sources import match_lines
from touchline.storage.datasets import conform_to_schema
from touchline.storage.increments import AppendTable
from touchline.storage.versions import Version

BRONZE_HISTORY = replace(
    BRONZE,
    name="matches_bronze_history",
    comment="Every loaded version of every match: the first load, and each delivery since.",
    keys=(),
)
# Deduplication keys that identify previously loaded files and lines.
_FILE_KEY = ["source_file", "ingested_at"]
_LINE_KEY = [*_FILE_KEY, "row_hash"]
# These silver columns are updated on upsert, but changes to them don't count as match corrections.
_SILVER_LINEAGE_COLUMNS = ("ingested_at", "batch_id", *LINK_COLUMNS)


def get_or_create_history(run: Run, initial_df: DataFrame) -> AppendTable:
    """Return the bronze history table, seeding it with `initial_df` if it has no versions."""
    history = run.append_table(BRONZE_HISTORY, match_lines.HISTORY_SCHEMA)
    if not history.versions.count():
        history.append(conform_to_schema(initial_df, history.schema))
    return history


def load_history(run: Run, initial_df: DataFrame) -> StageStatus:
    """Initialize the history table if needed and build the silver and gold tables from it."""
    history = get_or_create_history(run, initial_df)
    return _refresh_silver_and_gold(
        run, "history", history.read(), history.versions.get(1).rows
    )


def apply_delivery(run: Run, lines_df: DataFrame) -> StageStatus:
    """Append new well-formed lines to the history table, then refresh silver and gold.

    Matches are inserted, updated and deleted, and gold rows whose key is no longer in the source
    are deleted. Only changed partitions are rewritten, so reapplying the same lines changes no
    table. Failed gold checks are reported but don't block the writes.
    """
    history = run.append_table(BRONZE_HISTORY, match_lines.HISTORY_SCHEMA)
    landing_df = materialize(
        match_lines.build_landing_rows(match_lines.parse_lines(lines_df), run.run_id)
    )
    existing_df = history.read().filter("line_id IS NOT NULL")
    new_df, maybe_seen_df = split_by_bloom_filter(
        match_lines.filter_well_formed(landing_df), existing_df.select(*_FILE_KEY)
    )
    to_append_df = new_df.unionByName(
        maybe_seen_df.join(existing_df, _LINE_KEY, "anti")
    )
    quarantine_df = match_lines.build_quarantine_rows(landing_df)
    history_version, _ = run_concurrently(
        run.spark,
        lambda: history.append(conform_to_schema(to_append_df, history.schema)),
        lambda: run.table(QUARANTINE).upsert(quarantine_df, ["source_file", "line_id"]),
    )
    return _refresh_silver_and_gold(
        run, "delivery", history.read(), history_version.rows
    )


def _refresh_silver_and_gold(
    run: Run, stage: str, bronze: DataFrame, rows_in: int
) -> StageStatus:
    latest_df = run.stamped(
        current_matches(bronze, sequence="struct(key_id, line_id)", in_place=True)
    )
    silver = run.table(SILVER)
    versions = {
        SILVER.name: silver.upsert(
            latest_df, SILVER.keys, delete_missing=True, lineage=_SILVER_LINEAGE_COLUMNS
        )
    }
    matches_df = silver.read()

    def refresh_table(name: str) -> tuple[str, Version]:
        gold_df = run.stamped(GOLD_PLANS[name](matches_df))
        return name, run.table(GOLD[name]).upsert(
            gold_df, GOLD[name].keys, delete_missing=True
        )

    versions.update(parallel_map(run.spark, refresh_table, GOLD))
    create_views(run)
    checks = quality.check_gold_contract(
        {name: run.catalog.read(name) for name in GOLD}
    )
    return run.finish(
        stage,
        rows_in=rows_in,
        rows_out=sum(version.rows for version in versions.values()),
        violations=format_failed_checks(checks),
        changes={
            name: version.details["changes"] for name, version in versions.items()
        },
    )
