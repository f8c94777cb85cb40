"""Streaming jobs for the bronze, quarantine and silver match tables and current team form."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.functions import named
from touchline.jobs.match_tables import BRONZE, QUARANTINE, SILVER
from touchline.jobs.run import Run
from touchline.operators.latest import first_per_key
from touchline.operators.lookup import lookup_join
from touchline.operators.stacking import union_by_name
from touchline.plans.match.form import current_form
from touchline.plans.match.perspectives import RESULT_COLUMNS, team_matches
from touchline.plans.match.silver import IS_VALID, standardize, with_result
from touchline.sources import match_lines
from touchline.sources.match_lines import (
    build_bronze_rows,
    parse_lines,
    build_quarantine_rows,
)
from touchline.storage.catalog import TableSpec
from touchline.streaming.runner import start, start_upserts

LIVE_BRONZE = replace(
    BRONZE, name="matches_bronze_live", properties={"quality_tier": "raw"}
)
LIVE_QUARANTINE = replace(QUARANTINE, name="matches_quarantine_live")
LIVE_SILVER = replace(
    SILVER, name="matches_silver_live", properties={"quality_tier": "cleansed"}
)
FORM_MATCHES = replace(
    LIVE_SILVER, name="team_form_live_matches", bucket_key="match_id"
)
FORM_RESULTS = TableSpec(
    "team_form_live_results",
    "silver",
    "Each team's result in each of its matches.",
    keys=["team", "match_id"],
    bucket_key="team",
)
LIVE_FORM = TableSpec(
    "team_form_live", "gold", "Each team's form after its latest match.", keys=["team"]
)


def start_bronze_ingest(
    run: Run, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each input data line exactly once to either the bronze or the quarantine table."""
    parsed_df = parse_lines(lines)
    bronze_table = run.append_table(
        LIVE_BRONZE, build_bronze_rows(parsed_df, run.run_id).schema
    )
    quarantine_table = run.append_table(
        LIVE_QUARANTINE, build_quarantine_rows(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Parse the lines only once. The bronze table reuses the landing files of well-formed rows.
        location = bronze_table.versions.new_location()
        landing_df = match_lines.build_landing_rows(
            batch_df, f"{run.run_id}-{batch_id}"
        )
        staged_df = match_lines.write_landing_rows(landing_df, location)
        folder = match_lines.WELL_FORMED_PARTITION
        bronze_table.append_once(
            match_lines.filter_well_formed(staged_df), batch_id, f"{location}/{folder}"
        )
        quarantine_table.append_once(build_quarantine_rows(staged_df), batch_id)

    return start(run, LIVE_BRONZE, parsed_df, write_batch, interval)


def build_ingest_report(run: Run) -> DataFrame:
    """Return loaded and quarantined row counts and the loaded match date range per source file."""
    read_table = run.catalog.read
    loaded_df = read_table(LIVE_BRONZE.name).selectExpr(
        "source_file", "match_date", "true AS ok"
    )
    quarantined_df = read_table(LIVE_QUARANTINE.name).selectExpr(
        "source_file", "false AS ok"
    )
    return (
        union_by_name([loaded_df, quarantined_df])
        .groupBy("source_file")
        .agg(
            *named(
                loaded_rows="count_if(ok)",
                quarantined_rows="count_if(NOT ok)",
                min_date="min(match_date)",
                max_date="max(match_date)",
            )
        )
    )


def build_match_changes(versions_df: DataFrame) -> DataFrame:
    """Return each match's latest standardized version as a silver row, marked `removed` if invalid.

    Invalid versions stay in the state store, so a late-arriving older version can't restore a
    deleted match. Versions are partially aggregated within each partition before the shuffle.
    """
    fields = ", ".join(versions_df.drop("match_id", "sequence").columns)
    latest_df = (
        versions_df.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*named(newest=f"max_by(struct({fields}), struct(ingested_at, sequence))"))
    )
    matches_df = with_result(latest_df.select("match_id", "newest.*"))
    return matches_df.select("*", *named(removed=f"NOT {IS_VALID}"))


def start_silver_upsert(
    run: Run, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert matches into the live silver table, handling late, duplicate and corrected records."""
    return start_upserts(
        run, LIVE_SILVER, build_match_changes(standardize(records)), interval
    )


def start_team_form(
    run: Run, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep each team's current form up to date as results and corrections arrive.

    Deleting a match brings an older one back into a team's form window, so keeping only recent
    matches as state is not enough. All results are stored in two tables instead: one bucketed by
    match, to look up a corrected match's previous teams, and one by team. Each batch reads only
    the buckets of the matches and teams it affects.
    """
    versions_df = standardize(records).drop(
        "stadium_name", "city_name", "country_name", "batch_id"
    )
    changes_df = build_match_changes(versions_df).select(*RESULT_COLUMNS, "removed")
    matches_table = run.keyed_table(FORM_MATCHES, changes_df.schema)
    results_table = run.keyed_table(
        FORM_RESULTS, _build_team_results(matches_table.read(), removed=False).schema
    )
    form_table = run.keyed_table(
        LIVE_FORM,
        _build_form_changes(results_table.read(), results_table.read()).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_table.upsert(batch_df, batch_id)
        incoming_df = matches_table.changes(batch_id)
        previous_df = matches_table.read(
            batch_id, matches_table.changed_buckets(batch_id)
        )
        deletes_df = _build_team_results(
            previous_df.join(incoming_df, "match_id", "semi"), removed=True
        )
        upserts_df = _build_team_results(
            incoming_df.filter("NOT removed"), removed=False
        )
        result_changes_df = first_per_key(
            union_by_name([deletes_df, upserts_df]), FORM_RESULTS.keys, [asc("removed")]
        )
        results_table.upsert(result_changes_df, batch_id)
        bucket_results_df = results_table.read(
            buckets=results_table.changed_buckets(batch_id)
        )
        form_table.upsert(
            _build_form_changes(results_table.changes(batch_id), bucket_results_df),
            batch_id,
        )

    return start(run, LIVE_FORM, changes_df, write_batch, interval)


def _build_team_results(matches: DataFrame, removed: bool) -> DataFrame:
    results_df = team_matches(matches).select(
        "team", "match_id", "match_date", "result", "points"
    )
    return results_df.withColumn("removed", lit(removed))


def _build_form_changes(
    result_changes_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Recompute form for teams with changed results, marking those with no results as `removed`."""
    teams_df = result_changes_df.select("team").distinct()
    form_df = current_form(lookup_join(results_df, teams_df, ["team"], how="semi"))
    return teams_df.join(form_df, "team", "left").select(
        "*", *named(removed="total_matches IS NULL")
    )
