"""Data-quality checks. All checks on a dataset run in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions import first_match, identifier, named, rows_of, text


@dataclass(frozen=True)
class Check:
    """An aggregate metric and the conditions that determine its status.

    The check is 'PASS' if `passes` holds, else 'WARN' if `warns` holds, else 'FAIL'. Both
    conditions may reference `observed` and the dataset's `total_rows`.
    """

    name: str
    observe: str
    passes: str = "observed = 0"
    warns: str = "false"


def min_rows(name: str, minimum: int = 1) -> Check:
    """Build a check that the dataset has at least `minimum` rows."""
    return Check(name, "count(*)", passes=f"observed >= {minimum}")


def none_where(name: str, condition: str) -> Check:
    """Build a check that no row matches `condition`."""
    return Check(name, f"count_if({condition})")


def no_nulls(columns: Sequence[str], warn_under_percent: int = 0) -> list[Check]:
    """Build a 'null_<column>' check per column. Null rates below `warn_under_percent` only warn."""
    warn_condition = f"100 * observed < {warn_under_percent} * total_rows"
    return [
        Check(f"null_{name}", f"count_if({name} IS NULL)", warns=warn_condition)
        for name in columns
    ]


def unique(name: str, keys: Sequence[str]) -> Check:
    """Build a null-safe uniqueness check that counts the rows beyond the first for each key."""
    return Check(name, f"count(*) - count(DISTINCT struct({', '.join(keys)}))")


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], context: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per check with `metric`, `observed` and `status`, even if `df` is empty.

    `context` holds extra aggregates that are computed in the same pass and added to every row.
    """
    context = context or {}
    observations = {
        f"_observed_{i}": f"bigint({check.observe})" for i, check in enumerate(checks)
    }
    aggregated_df = df.agg(*named(total_rows="count(*)", **observations, **context))
    metrics = rows_of(
        {"metric": text(check.name), "observed": column}
        for check, column in zip(checks, observations)
    )
    status_cases = " ".join(
        f"WHEN {text(check.name)} THEN "
        + first_match({"PASS": check.passes, "WARN": check.warns}, otherwise="FAIL")
        for check in checks
    )
    return aggregated_df.select("total_rows", *context, metrics).select(
        "metric", "observed", *named(status=f"CASE metric {status_cases} END"), *context
    )


def verify_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `check_name`, `observed` and a `passed` flag."""
    results_df = evaluate_checks(df, checks)
    return results_df.selectExpr(
        "metric AS check_name", "observed", "status = 'PASS' AS passed"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and total string length of each column.

    Comparing the profiles of a source and its copy reveals lost rows, lost values and truncation.
    """
    agg_exprs = {"row_count": "count(*)"}
    for i, column in enumerate(map(identifier, df.columns)):
        agg_exprs[f"_filled_{i}"] = f"count({column})"
        agg_exprs[f"_chars_{i}"] = f"coalesce(sum(length(string({column}))), 0)"
    return df.agg(*named(**agg_exprs)).select(
        rows_of(
            {
                "column_name": text(column),
                "row_count": "row_count",
                "filled_count": f"_filled_{i}",
                "total_chars": f"_chars_{i}",
            }
            for i, column in enumerate(df.columns)
        )
    )


def control_totals(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the row count and the sum of `column`, for post-load reconciliation."""
    return df.agg(
        *named(
            row_count="count(*)", control_total=f"coalesce(sum(bigint({column})), 0)"
        )
    )
