"""Aggregations across matches and match events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.functions import era, named, ratio
from touchline.operators.lookup import lookup_join
from touchline.operators.stacking import union_by_name, union_with_label

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%, at 8 KB per sketch.
SKETCH_BITS = 14
SKETCH_MERGE_BUCKETS = 64
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_ERA_OR_UNKNOWN = f"coalesce({era('match_date')}, 'unknown')"


def tournament_cross_summary(
    matches: DataFrame, goals: DataFrame, bookings: DataFrame, substitutions: DataFrame
) -> DataFrame:
    """Count silver matches, goals, scorers, bookings and substitutions per tournament."""
    facts = union_by_name(
        [
            matches.select("tournament_id", "match_id"),
            goals.select("tournament_id", "goal_id", "player_id"),
            bookings.select("tournament_id", "booking_id"),
            substitutions.select("tournament_id", "coming_on"),
        ]
    )
    return (
        facts.filter("tournament_id IS NOT NULL")
        .groupBy("tournament_id")
        .agg(
            *named(
                num_matches="count(match_id)",
                num_goals="count(goal_id)",
                num_scorers="count(DISTINCT player_id)",
                num_bookings="count(booking_id)",
                num_substitutions="count_if(coming_on = 1)",
                goals_per_match=ratio("num_goals", "num_matches"),
                bookings_per_match=ratio("num_bookings", "num_matches"),
            )
        )
    )


def find_score_mismatches(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Return silver matches whose goal event counts differ from the recorded score.

    Tournaments with no goal events are skipped. Events are deduplicated before counting.
    """
    tournaments_with_goals = goals.select("tournament_id").distinct()
    goal_counts = (
        goals.select("key_id", "match_id", "home_team", "away_team")
        .distinct()
        .groupBy("match_id")
        .agg(
            *named(
                home_events="count_if(home_team = 1)",
                away_events="count_if(away_team = 1)",
            )
        )
    )
    return (
        lookup_join(matches, tournaments_with_goals, ["tournament_id"], how="semi")
        .join(goal_counts, "match_id", "left")
        .selectExpr(
            *("match_id", "tournament_id", "home_goals", "away_goals"),
            "coalesce(home_events, 0) AS home_goal_events",
            "coalesce(away_events, 0) AS away_goal_events",
        )
        .filter("home_goal_events <> home_goals OR away_goal_events <> away_goals")
    )


def era_participation(appearances: DataFrame) -> DataFrame:
    """Estimate distinct players, teams and matches per decade and overall ('all') in one scan.

    There are only a few decades, so sketches are pre-aggregated in buckets for parallelism.
    """
    id_cols = {"players": "player_id", "teams": "team_id", "matches": "match_id"}
    sketches = {
        name: f"hll_sketch_agg({column}, {SKETCH_BITS})"
        for name, column in id_cols.items()
    }
    partial = (
        appearances.select(
            *id_cols.values(),
            *named(
                decade=_ERA_OR_UNKNOWN,
                merger=f"spark_partition_id() % {SKETCH_MERGE_BUCKETS}",
            ),
        )
        .groupBy("decade", "merger")
        .agg(*named(rows="count(*)", **sketches))
    )
    merge_exprs = named(
        appearance_rows="coalesce(sum(rows), 0)",
        **{name: f"hll_union_agg({name})" for name in id_cols},
    )
    merged = union_by_name(
        [partial.groupBy("decade").agg(*merge_exprs), partial.agg(*merge_exprs)]
    )
    # The estimate of an unmerged sketch depends on row order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    estimates = {
        f"distinct_{name}": f"hll_sketch_estimate(hll_union({name}, {name}))"
        for name in id_cols
    }
    return merged.select(
        *named(
            era="coalesce(decade, 'all')",
            appearance_rows="appearance_rows",
            **estimates,
        )
    )


def minute_quantiles(events_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the event minute by event kind and decade."""
    minutes = union_with_label(
        {
            kind: df.select("match_date", "minute_regulation")
            for kind, df in events_by_kind.items()
        },
        "kind",
    )
    quantiles = f"approx_percentile(minute_regulation, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    return (
        minutes.filter("minute_regulation IS NOT NULL")
        .groupBy("kind", *named(era=_ERA_OR_UNKNOWN))
        .agg(*named(event_count="count(*)", q=quantiles))
        .selectExpr(
            "kind", "era", "event_count", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
