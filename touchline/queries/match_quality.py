"""Read-only data quality checks for match deliveries and the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.match import GOLD_PLANS, profile_layer
from touchline.jobs.run import Run
from touchline.plans.freshness import freshness
from touchline.plans.match import quality
from touchline.plans.match.silver import latest_versions, standardize
from touchline.queries.inputs import load_silver_matches
from touchline.session import materialize, create_report_df, parallel_map
from touchline.sources.match_lines import detect_header_drift, parse_lines
from touchline.sources.tables import read_table, get_table_path

_CHECK_TIMES = (datetime(2024, 1, 2, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC))


def match_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each source file's header and the expected match columns."""
    return detect_header_drift(read_table(spark, data_dir, "match_csv_lines"))


def match_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming matches as new, changed or unchanged relative to the existing records."""
    parsed = parse_lines(read_table(spark, data_dir, "match_csv_lines"))
    return quality.detect_delivery_changes(
        parsed, read_table(spark, data_dir, "match_records")
    )


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a delivery before loading: corrupt lines, duplicate keys, nulls and date range."""
    return quality.profile_delivery(
        parse_lines(read_table(spark, data_dir, "match_csv_lines"))
    )


def silver_quality_profile(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Profile all match versions for duplicates, nulls, invalid scores and future dates."""
    return quality.profile_versions(
        read_table(spark, data_dir, "match_records"), run_date
    )


def quality_overall_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall bronze and silver quality grades, as written to their status records."""
    run = Run.scratch(spark)
    profilers = {"bronze": bronze_quality_profile, "silver": silver_quality_profile}

    def grade_layer(layer: str) -> tuple:
        _, grade = profile_layer(layer, profilers[layer](spark, data_dir))
        run.finish(f"{layer}_profile", rows_in=grade.total_rows, **grade._asdict())
        return layer, *grade

    return create_report_df(
        spark,
        parallel_map(spark, grade_layer, profilers),
        "layer string, total_rows bigint, passed_checks int, warned_checks int, failed_checks int,"
        " overall_grade string, reasons string",
    )


def bronze_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze table, read with its actual schema, against its contract with silver."""
    return quality.check_bronze_contract(
        spark.read.parquet(get_table_path(data_dir, "match_records"))
    )


def silver_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silver contract on each match's latest version, before dropping invalid rows."""
    records = read_table(spark, data_dir, "match_records")
    latest = latest_versions(standardize(records))
    timestamped = latest.selectExpr("*", "current_timestamp() AS processed_at")
    return quality.check_silver_contract(timestamped, bronze_rows=records.count())


def gold_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the eight gold tables for null dimensions, empty output, leakage and invalid rates."""
    matches = materialize(load_silver_matches(spark, data_dir))
    return quality.check_gold_contract(
        {name: plan(matches) for name, plan in GOLD_PLANS.items()}
    )


def freshness_sla(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = _CHECK_TIMES
) -> DataFrame:
    """Check whether bronze is fresh enough for each environment to process at the given times."""
    return freshness(
        read_table(spark, data_dir, "match_records"), "ingested_at", check_times
    )
