"""Data quality profiles and data contracts for the bronze, silver and gold match layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from touchline.functions import first_match, flag, named
from touchline.operators.checks import (
    Check,
    evaluate_checks,
    min_rows,
    no_nulls,
    none_where,
    unique,
    verify_checks,
)
from touchline.operators.latest import latest_per_key
from touchline.operators.stacking import union_with_label
from touchline.plans.match.silver import MAX_GOALS, NO_WINNER, standardize, with_result
from touchline.sources.match_lines import MATCH_COLUMNS, filter_well_formed

MIN_BRONZE_ROWS = 900
FIRST_YEAR = 1930
MIN_RETENTION_PERCENT = 95
NULL_WARNING_PERCENT = 5

# Columns that should never be null in a delivery and in cleansed matches, respectively.
CRITICAL_DELIVERY_COLUMNS = (
    "key_id",
    "match_id",
    "match_date",
    "home_team_name",
    "away_team_name",
    "result",
)
CRITICAL_SILVER_COLUMNS = (
    "match_id",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "winner",
)
# Columns that the bronze table must have.
REQUIRED_BRONZE_COLUMNS = (
    "match_id",
    "match_date",
    "home_team_name",
    "away_team_name",
    "home_team_score",
    "away_team_score",
    "tournament_name",
    "stage_name",
    "ingested_at",
    "batch_id",
)
# Dimension columns of each gold table. Consumers slice by these, so they should never be null.
GOLD_DIMENSIONS = {
    "team_performance": ("team", "team_code"),
    "tournament_summary": ("tournament_name",),
    "head_to_head": ("team_1", "team_2"),
    "team_form": ("team", "match_id", "match_date"),
    "home_advantage": ("era", "stage_name", "country_name"),
    "stage_performance": ("team", "team_code", "stage_category"),
    "upset_analysis": ("match_id",),
    "era_trends": ("era",),
}
_GOLD_RULES = {
    "team_form": [
        none_where("leakage", "team_match_number = 1 AND form_5_wins IS NOT NULL")
    ],
    "team_performance": [
        none_where("win_rate_range", "win_rate NOT BETWEEN 0 AND 100")
    ],
}
# The grade assigned to a layer's profile if any of these metrics is above 0.
CRITICAL_METRICS = {
    "bronze": ("WARN", ("corrupt_records", "duplicate_key_ids")),
    "silver": ("FAIL", ("future_dates", "negative_goals")),
}
_DATE_RANGE = {"min_date": "min(match_date)", "max_date": "max(match_date)"}


class QualityGrade(NamedTuple):
    """Summary of a quality profile. `reasons` lists the metrics that determined the grade."""

    total_rows: int
    passed_checks: int
    warned_checks: int
    failed_checks: int
    overall_grade: str
    reasons: str


def profile_delivery(parsed: DataFrame) -> DataFrame:
    """Profile parsed lines for corrupt records, duplicate keys and critical nulls before loading."""
    checks = [
        min_rows("total_rows"),
        Check("corrupt_records", "count_if(malformed)", warns="true"),
        Check("duplicate_key_ids", "count(*) - count(DISTINCT key_id)"),
        *no_nulls(CRITICAL_DELIVERY_COLUMNS, NULL_WARNING_PERCENT),
    ]
    return evaluate_checks(parsed, checks, _DATE_RANGE)


def profile_versions(bronze_df: DataFrame, run_date: date) -> DataFrame:
    """Profile all cleansed bronze versions for duplicates, nulls, bad scores and future dates."""

    def count_scores_where(condition: str) -> str:
        return f"count_if(home_goals {condition}) + count_if(away_goals {condition})"

    checks = [
        min_rows("total_rows"),
        Check(
            "duplicate_match_ids", "count(*) - count(DISTINCT match_id)", warns="true"
        ),
        Check("negative_goals", count_scores_where("< 0")),
        Check("extreme_goals", count_scores_where(f"> {MAX_GOALS}"), warns="true"),
        none_where("future_dates", f"match_date > DATE '{run_date}'"),
        *no_nulls(CRITICAL_SILVER_COLUMNS, NULL_WARNING_PERCENT),
    ]
    return evaluate_checks(with_result(standardize(bronze_df)), checks, _DATE_RANGE)


def overall_grade(layer: str, profile: Sequence[Row]) -> QualityGrade:
    """Grade a layer using only its critical metrics. An empty layer always fails."""
    observed = {row.metric: row.observed for row in profile}
    grade, critical_metrics = CRITICAL_METRICS[layer]
    reasons = sorted(metric for metric in critical_metrics if observed[metric])
    if not observed["total_rows"]:
        grade, reasons = "FAIL", ["total_rows"]
    counts = (
        sum(row.status == status for row in profile)
        for status in ("PASS", "WARN", "FAIL")
    )
    return QualityGrade(
        observed["total_rows"], *counts, grade if reasons else "PASS", ",".join(reasons)
    )


def check_bronze_contract(bronze_df: DataFrame) -> DataFrame:
    """Check the bronze table's row count, dates, keys, ingestion metadata and required columns."""
    missing_columns = set(REQUIRED_BRONZE_COLUMNS) - set(bronze_df.columns)
    # Add missing columns as nulls so they fail their own checks without blocking the others.
    padded_df = bronze_df.select("*", *named(**dict.fromkeys(missing_columns, "NULL")))
    checks = [
        min_rows("min_rows", MIN_BRONZE_ROWS),
        Check(
            "earliest_year", "min(year(match_date))", passes=f"observed >= {FIRST_YEAR}"
        ),
        *no_nulls(["match_id"]),
        none_where("null_metadata", "ingested_at IS NULL OR batch_id IS NULL"),
        Check("missing_columns", str(len(missing_columns))),
    ]
    return verify_checks(padded_df, checks)


def check_silver_contract(matches: DataFrame, bronze_rows: int) -> DataFrame:
    """Check silver rows for completeness, consistency, uniqueness and retention from bronze.

    `matches` must already have the `processed_at` audit column.
    """
    meets_retention = f"100 * observed >= {MIN_RETENTION_PERCENT * bronze_rows}"
    missing_winner = (
        f"match_outcome <> 'draw' AND coalesce(winner, '{NO_WINNER}') = '{NO_WINNER}'"
    )
    goals_out_of_range = f"least(home_goals, away_goals) < 0 OR greatest(home_goals, away_goals) > {MAX_GOALS}"
    checks = [
        Check("row_preservation", "count(*)", passes=meets_retention),
        *no_nulls([*CRITICAL_SILVER_COLUMNS, "match_outcome", "processed_at"]),
        none_where("winner_logic", missing_winner),
        none_where("goal_range", goals_out_of_range),
        unique("duplicate_match_ids", ["match_id"]),
    ]
    return verify_checks(matches, checks)


def check_gold_contract(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check gold tables for emptiness, null dimensions, target leakage and out-of-range rates."""
    results = {
        name: verify_checks(
            df,
            [
                min_rows("non_empty"),
                *no_nulls(GOLD_DIMENSIONS[name]),
                *_GOLD_RULES.get(name, []),
            ],
        )
        for name, df in tables.items()
    }
    return union_with_label(results, "dataset")


def detect_delivery_changes(parsed: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Classify each delivered match as 'new', 'changed' or 'unchanged' against the bronze table.

    Each match's latest delivered line is compared with its latest ingested row, field by field,
    using null-safe equality and no normalization.
    """
    incoming_df = latest_per_key(
        filter_well_formed(parsed).filter("match_id IS NOT NULL"),
        ["match_id"],
        ["delivered_at", "line_id"],
    )
    existing_df = latest_per_key(
        bronze_df.filter("match_id IS NOT NULL"),
        ["match_id"],
        ["ingested_at", "key_id"],
    )
    diff_count = " + ".join(
        flag(f"NOT new.{name} <=> old.{name}") for name in MATCH_COLUMNS
    )
    diff_df = (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), "match_id", "left")
        .selectExpr(
            "match_id",
            "new.line_id",
            f"if(old.match_id IS NULL, NULL, {diff_count}) AS changed_fields",
        )
    )
    status = first_match(
        {"unchanged": "changed_fields = 0", "changed": "changed_fields > 0"},
        otherwise="new",
    )
    return diff_df.select(
        "match_id", "line_id", *named(status=status), "changed_fields"
    )
