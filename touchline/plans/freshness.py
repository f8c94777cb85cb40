"""Freshness checks that determine whether a table was loaded recently enough to process."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from touchline.config import ENVIRONMENTS, FRESHNESS_HOURS
from touchline.functions import first_match, instant, named, ratio, rows_of, text
from touchline.functions.calendar import MICROS_PER_HOUR


def freshness(
    df: DataFrame,
    loaded_at_col: str,
    check_times: Sequence[datetime],
    environments: Sequence[str] = ENVIRONMENTS,
    max_age_hours: int = FRESHNESS_HOURS,
) -> DataFrame:
    """Return the latest row's age and the action to take for each environment and check time.

    A stale table blocks prod ('fail') but not other environments ('warn'). An empty table has a
    null age and yields 'warn' in every environment.
    """
    latest_col = f"latest_{loaded_at_col}"
    checks = rows_of(
        {
            "environment": text(environment),
            "check_date": f"DATE '{check_time.astimezone(UTC).date()}'",
            "age": f"unix_micros({instant(check_time)}) - unix_micros({latest_col})",
        }
        for environment in environments
        for check_time in check_times
    )
    action_rules = {
        "fail": "is_stale AND environment = 'prod'",
        "warn": "is_stale OR age IS NULL",
    }
    return (
        df.agg(*named(**{latest_col: f"max({loaded_at_col})"}))
        .select(checks, latest_col)
        .select(
            *("environment", "check_date", latest_col),
            *named(
                staleness_hours=ratio("age", f"{MICROS_PER_HOUR}L", digits=1),
                is_stale=f"coalesce(age > {max_age_hours * MICROS_PER_HOUR}L, false)",
                action=first_match(action_rules, otherwise="proceed"),
            ),
        )
    )
