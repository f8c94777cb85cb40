"""Match pipeline jobs: raw CSV lines to bronze, bronze to silver, and silver to gold."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.jobs.match_tables import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    TOURNAMENT_HOSTS,
)
from touchline.jobs.run import Run, Stages, StageStatus, format_failed_checks
from touchline.plans.match import form, quality, records, trends, upsets
from touchline.plans.match.silver import current_matches
from touchline.plans.match.views import VIEWS, View
from touchline.session import (
    materialize,
    create_report_df,
    parallel_map,
    run_concurrently,
)
from touchline.sources import match_lines
from touchline.storage.datasets import PERIOD_COLUMN, PROCESSED_AT_COLUMN, Dataset

log = logging.getLogger(__name__)

GOLD_PLANS = {
    "team_performance": records.team_performance,
    "tournament_summary": trends.tournament_summary,
    "head_to_head": records.head_to_head,
    "team_form": form.team_form,
    "home_advantage": trends.home_advantage,
    "stage_performance": records.stage_performance,
    "upset_analysis": upsets.upset_analysis,
    "era_trends": trends.era_trends,
}
# No gold table reads these silver columns, so a refresh can skip cleaning and materializing them.
UNUSED_BY_GOLD = (
    *("tournament_id", "stadium_name", "city_name"),
    *("home_penalties", "away_penalties", "batch_id"),
)


def stages(read_lines: Callable[[], DataFrame]) -> Stages:
    """Return the bronze, silver and gold stages. Each reads the previous stage's output."""
    return {
        "bronze": lambda run: ingest_bronze(run, read_lines()),
        "silver": load_silver,
        "gold": publish_gold,
    }


def ingest_bronze(run: Run, lines_df: DataFrame) -> StageStatus:
    """Overwrite the bronze and quarantine tables with a delivery, then check the bronze contract.

    Header drift and failed profile metrics only log warnings. A delivery with no data lines fails
    the stage and leaves existing tables unchanged.
    """
    bronze = run.table(BRONZE)
    quarantine = run.table(QUARANTINE)
    if bronze.versions.count() and match_lines.filter_data_lines(lines_df).isEmpty():
        return run.finish("bronze", 0, 0, ["no_rows"])

    # Parse the lines once and reuse the well-formed landing partition as the bronze table's files.
    location = bronze.versions.new_location()
    parsed_df = match_lines.build_landing_rows(
        match_lines.parse_lines(lines_df), run.run_id
    )
    drifted_file_count, landing_df = run_concurrently(
        run.spark,
        lambda: _warn_on_header_drift(lines_df),
        lambda: match_lines.write_landing_rows(parsed_df, location),
    )
    (profile, grade), quarantine_version = run_concurrently(
        run.spark,
        lambda: profile_layer("bronze", quality.profile_delivery(landing_df)),
        lambda: quarantine.overwrite(match_lines.build_quarantine_rows(landing_df)),
    )
    well_formed_df = match_lines.filter_well_formed(landing_df).select(
        *match_lines.BRONZE_COLUMNS
    )
    if row_count := profile["total_rows"] - profile["corrupt_records"]:
        bronze.adopt(
            f"{location}/{match_lines.WELL_FORMED_PARTITION}",
            well_formed_df.schema,
            row_count,
        )
    else:
        bronze.overwrite(well_formed_df)
    return run.finish(
        "bronze",
        rows_in=profile["total_rows"],
        rows_out=row_count,
        violations=format_failed_checks(quality.check_bronze_contract(bronze.read())),
        quarantined=quarantine_version.rows,
        drifted_files=drifted_file_count,
        profile=profile,
        overall_grade=grade.overall_grade,
        reasons=grade.reasons,
    )


def load_silver(run: Run, bronze: DataFrame | None = None) -> StageStatus:
    """Overwrite the silver table with the current, valid matches, then check the silver contract.

    Reads this run's bronze table unless `bronze` is provided. An empty source, or a stale one in
    prod, fails the stage and leaves an existing table unchanged.
    """
    bronze = run.table(BRONZE).read() if bronze is None else bronze
    freshness = run.check_freshness(BRONZE.name, bronze, "ingested_at")
    if freshness.action == "fail":
        return run.finish(
            "silver", violations=[f"stale_source: {freshness.staleness_hours}"]
        )
    silver = run.table(SILVER, source_staleness_hours=freshness.staleness_hours)
    if silver.versions.count() and bronze.isEmpty():
        return run.finish("silver", 0, 0, ["no_rows"])

    (profile, grade), silver_version = run_concurrently(
        run.spark,
        lambda: profile_layer(
            "silver", quality.profile_versions(bronze, run.now.date())
        ),
        lambda: silver.overwrite(run.stamped(current_matches(bronze))),
    )
    rows_in = profile["total_rows"]
    rows_out = silver_version.rows
    violations = format_failed_checks(
        quality.check_silver_contract(silver.read(), rows_in)
    )
    return run.finish(
        "silver",
        rows_in,
        rows_out,
        violations if rows_in else ["no_rows"],
        duplicates_removed=profile["duplicate_match_ids"] - profile["null_match_id"],
        matches_left_out=rows_in - profile["duplicate_match_ids"] - rows_out,
        profile=profile,
        overall_grade=grade.overall_grade,
        reasons=grade.reasons,
    )


def publish_gold(run: Run) -> StageStatus:
    """Refresh the eight gold tables from the silver table, validate them and replace the views."""
    silver = run.table(SILVER)
    silver_version = silver.versions.get()
    matches_df = silver.read(silver_version.number)
    freshness = run.check_freshness(SILVER.name, matches_df, "processed_at")
    if freshness.action == "fail":
        return run.finish(
            "gold", violations=[f"stale_source: {freshness.staleness_hours}"]
        )

    row_counts = _write_gold_tables(run, matches_df, GOLD, freshness.staleness_hours)
    create_views(run)
    gold_dfs = {name: run.catalog.read(name) for name in GOLD}
    return run.finish(
        "gold",
        rows_in=silver_version.rows,
        rows_out=sum(row_counts.values()),
        violations=format_failed_checks(quality.check_gold_contract(gold_dfs)),
        row_counts=row_counts,
        views=[view.name for view in VIEWS],
    )


def refresh_gold_tables(
    run: Run, bronze: DataFrame, names: Collection[str] = GOLD
) -> StageStatus:
    """Refresh the named gold tables directly from bronze, skipping quality checks and views.

    This is a fast path for applying late-arriving and corrected matches between full runs. Source
    freshness is based on the most recently ingested valid match.
    """
    matches_df = materialize(
        current_matches(bronze, in_place=True).drop(*UNUSED_BY_GOLD)
    )
    freshness = run.check_freshness(SILVER.name, matches_df, "ingested_at")
    if freshness.action == "fail":
        return run.finish(
            "gold_tables", violations=[f"stale_source: {freshness.staleness_hours}"]
        )
    row_counts = _write_gold_tables(run, matches_df, names, freshness.staleness_hours)
    return run.finish(
        "gold_tables", rows_out=sum(row_counts.values()), row_counts=row_counts
    )


def publish_tournament_hosts(run: Run, bronze: DataFrame) -> StageStatus:
    """Overwrite the tournament hosts table. Schema merging keeps removed columns as nulls."""
    hosts_df = trends.tournament_hosts(current_matches(bronze))
    version = run.table(TOURNAMENT_HOSTS).overwrite(hosts_df, merge_schema=True)
    return run.finish("tournament_hosts", rows_out=version.rows)


def publish_view(run: Run, matches_df: DataFrame, view: View) -> None:
    """Publish a single view and only the gold tables it depends on."""
    _write_gold_tables(run, matches_df, view.tables)
    create_views(run, [view])


def read_view(run: Run, view: View) -> DataFrame:
    """Read a view, first registering it and its stored tables if it isn't in the catalog."""
    if not run.catalog.has(view.name):
        for name in view.tables:
            run.table(GOLD[name]).publish()
        create_views(run, [view])
    return run.catalog.read(view.name)


def create_views(run: Run, views: Iterable[View] = VIEWS) -> None:
    """Create or replace views over the published gold tables."""
    for view in views:
        tables = {name: run.catalog.qualify(name) for name in view.tables}
        run.catalog.create_view(view.name, view.query.format(**tables), view.comment)


def profile_layer(
    layer: str, profile_df: DataFrame
) -> tuple[dict[str, int], quality.QualityGrade]:
    """Return a layer's counts by metric and overall quality grade, logging non-passing metrics."""
    metrics = profile_df.collect()
    log.info(
        "%s has matches from %s to %s", layer, metrics[0].min_date, metrics[0].max_date
    )
    issues = [
        f"{m.metric}={m.observed} ({m.status})" for m in metrics if m.status != "PASS"
    ]
    if issues:
        log.warning("Profile of %s: %s", layer, ", ".join(issues))
    return {row.metric: row.observed for row in metrics}, quality.overall_grade(
        layer, metrics
    )


def get_gold_history(run: Run) -> DataFrame:
    """Return every stored gold table version and the run that wrote it. Reads only metadata."""
    entries = []
    for name, spec in GOLD.items():
        for index, version in enumerate(run.table(spec).versions.newest_first()):
            tags = version.details["tags"]
            lineage = (
                tags["run_id"],
                datetime.fromisoformat(tags["run_time"]),
                tags["refresh_mode"],
            )
            staleness = tags.get("source_staleness_hours")
            entries.append(
                [name, version.number, *lineage, version.rows, staleness, index == 0]
            )
    return create_report_df(
        run.spark,
        entries,
        "dataset string, version int, run_id string, run_time timestamp, refresh_mode string,"
        " row_count bigint, source_staleness_hours double, is_current boolean",
    )


def build_gold_data_dictionary(run: Run) -> DataFrame:
    """Return catalog metadata for each column of the published gold tables.

    The processing timestamp and partition columns are excluded.
    """
    entries = []
    for table in run.catalog.names():
        properties = run.catalog.properties_of(table)
        if properties.get("layer") != "gold":
            continue
        keys = properties.get("keys", "").split(",")
        labels = [
            properties.get(name) for name in ("layer", "environment", "quality_tier")
        ]
        comment = run.catalog.comment_of(table)
        for column in (
            run.catalog.read(table).drop(PROCESSED_AT_COLUMN, PERIOD_COLUMN).schema
        ):
            key_flags = [column.name in keys, column.name == properties.get("time_key")]
            entries.append(
                [
                    table,
                    column.name,
                    *key_flags,
                    *labels,
                    comment,
                    column.metadata.get("comment"),
                ]
            )
    return create_report_df(
        run.spark,
        entries,
        "dataset string, column_name string, is_key boolean, is_time_key boolean, layer string,"
        " environment string, quality_tier string, table_comment string, column_comment string",
    )


def _write_gold_tables(
    run: Run,
    matches_df: DataFrame,
    names: Iterable[str],
    staleness_hours: float | None = None,
) -> dict[str, int]:
    """Write the named gold tables in the run's refresh mode and return their row counts.

    A full refresh overwrites the rows but never drops a column. An incremental refresh upserts by
    key, so rows whose key is no longer in the source are retained.
    """

    def refresh_table(name: str) -> tuple[str, int]:
        table = run.table(GOLD[name], source_staleness_hours=staleness_hours)
        gold_df = run.stamped(GOLD_PLANS[name](matches_df))
        if run.config.refresh_mode == "incremental":
            renamed_df = _find_renamed_matches(table) if name == "team_form" else None
            return name, table.upsert(gold_df, GOLD[name].keys, restamp=renamed_df).rows
        return name, table.overwrite(gold_df, merge_schema=True).rows

    return dict(parallel_map(run.spark, refresh_table, names))


def _find_renamed_matches(team_form: Dataset) -> DataFrame | None:
    """Return the IDs of matches that have form rows under more than two team names.

    Their current rows get a new `processed_at` even if unchanged, because the `match_features`
    view uses that timestamp to distinguish them from stale rows.
    """
    if not team_form.versions.count():
        return None
    return (
        team_form.read().groupBy("match_id").count().filter("count > 2").drop("count")
    )


def _warn_on_header_drift(lines_df: DataFrame) -> int:
    """Log and return the number of files whose header differs from the match file schema."""
    drift_df = match_lines.detect_header_drift(lines_df).filter("status <> 'PASS'")
    file_count, example = drift_df.agg(
        *named(files="count(*)", example="min(source_file)")
    ).first()
    if file_count:
        log.warning(
            "%d files have an unexpected header, among them %s", file_count, example
        )
    return file_count
