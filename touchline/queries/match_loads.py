"""Queries that run each match job in isolation and return its published output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions import text
from touchline.jobs import deliveries
from touchline.jobs import match as jobs
from touchline.jobs.match_tables import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    TOURNAMENT_HOSTS,
)
from touchline.jobs.run import Run, run_stages
from touchline.operators.checks import control_totals
from touchline.operators.stacking import union_with_label
from touchline.plans.match import views
from touchline.plans.match.silver import LINK_COLUMNS
from touchline.queries.inputs import (
    create_run_with_features,
    create_run_with_view,
    load_silver_matches,
)
from touchline.session import create_report_df
from touchline.sources.match_lines import parse_lines, build_quarantine_rows
from touchline.sources.tables import read_table
from touchline.storage.datasets import PERIOD_COLUMN, PROCESSED_AT_COLUMN

# The column summed as a control total to reconcile each gold table and view.
CONTROL_COLUMNS = {
    "team_performance": "total_wins",
    "tournament_summary": "total_goals",
    "head_to_head": "team_1_wins",
    "team_form": "form_5_points",
    "home_advantage": "home_wins",
    "stage_performance": "tournaments_at_stage",
    "upset_analysis": "is_upset",
    "era_trends": "close_matches",
    "match_features": "total_meetings",
    "team_rankings": "win_rate_rank",
    "tournament_dashboard": "total_draws",
}


def match_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines, quarantine malformed ones, and return the bronze table."""
    run = Run.scratch(spark)
    jobs.ingest_bronze(run, read_table(spark, data_dir, "match_csv_lines"))
    return run.catalog.read(BRONZE.name)


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the malformed lines and return it."""
    run = Run.scratch(spark)
    parsed = parse_lines(read_table(spark, data_dir, "match_csv_lines"))
    run.table(QUARANTINE).overwrite(build_quarantine_rows(parsed))
    return run.catalog.read(QUARANTINE.name)


def match_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table from versioned match records and return one cleaned row per match."""
    run = Run.scratch(spark)
    jobs.load_silver(run, read_table(spark, data_dir, "match_records"))
    return run.catalog.read(SILVER.name).drop(
        *LINK_COLUMNS, PROCESSED_AT_COLUMN, PERIOD_COLUMN
    )


def match_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold layer and return the row count and control total of each table and view."""
    run = Run.scratch(spark)
    run.table(SILVER).overwrite(run.stamped(load_silver_matches(spark, data_dir)))
    jobs.publish_gold(run)
    totals = {
        name: control_totals(run.catalog.read(name), column).selectExpr(
            f"{text('table' if name in GOLD else 'view')} AS kind", "*"
        )
        for name, column in CONTROL_COLUMNS.items()
    }
    return union_with_label(totals, "dataset")


def match_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold stages on the raw CSV lines and return their statuses."""
    stages = jobs.stages(lambda: read_table(spark, data_dir, "match_csv_lines"))
    statuses = run_stages(Run.scratch(spark), stages)
    return create_report_df(
        spark,
        [
            (result.stage, result.status, result.rows_in, result.rows_out)
            for result in statuses
        ],
        "stage string, status string, rows_in bigint, rows_out bigint",
    )


def match_delivery_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a delivery to the existing matches and return change counts for silver and gold."""
    initial_run = Run.scratch(spark)
    deliveries.load_history(initial_run, read_table(spark, data_dir, "match_records"))
    lines = read_table(spark, data_dir, "match_csv_lines")
    changes = deliveries.apply_delivery(Run(spark, initial_run.config), lines).details[
        "changes"
    ]
    # Label each table with the name of the query that returns it.
    changes[match_silver_load.__name__] = changes.pop(SILVER.name)
    return create_report_df(
        spark,
        [(name, *counts.values()) for name, counts in changes.items()],
        "dataset string, inserted bigint, updated bigint, deleted bigint, unchanged bigint",
    )


def tournament_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each tournament's host country, size and participating teams."""
    run = Run.scratch(spark)
    jobs.publish_tournament_hosts(run, read_table(spark, data_dir, "match_records"))
    return run.catalog.read(TOURNAMENT_HOSTS.name)


def gold_catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and return their data dictionary from the catalog."""
    run = Run.scratch(spark)
    jobs.refresh_gold_tables(run, read_table(spark, data_dir, "match_records"))
    return jobs.build_gold_data_dictionary(run)


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of both teams' form and head-to-head record, with one row per match."""
    return create_run_with_features(spark, data_dir).catalog.read(
        views.MATCH_FEATURES.name
    )


def team_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view that ranks teams by win rate and by goals scored."""
    return _publish_and_read_view(spark, data_dir, views.TEAM_RANKINGS)


def tournament_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view that compares each tournament's key metrics with those of its decade."""
    return _publish_and_read_view(spark, data_dir, views.TOURNAMENT_DASHBOARD)


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view: views.View
) -> DataFrame:
    return create_run_with_view(
        load_silver_matches(spark, data_dir), view
    ).catalog.read(view.name)
