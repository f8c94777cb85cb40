"""Match aggregates by tournament, host and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from touchline.functions import era, named, percent, ratio
from touchline.operators.latest import first_per_key
from touchline.operators.lookup import lookup_join
from touchline.plans.match.perspectives import team_matches

CLOSE_MARGIN = 1
BLOWOUT_MARGIN = 4

_SCORING_AGGREGATES = {
    "total_goals": "sum(total_goals)",
    "avg_goals_per_match": ratio("sum(total_goals)", "count(*)"),
    "max_goals_in_match": "max(total_goals)",
}
_OUTCOME_AGGREGATES = {
    "home_wins": "count_if(match_outcome = 'home_win')",
    "away_wins": "count_if(match_outcome = 'away_win')",
    "draws": "count_if(match_outcome = 'draw')",
}


def tournament_summary(matches: DataFrame) -> DataFrame:
    """Aggregate matches, goals, draws, extra time, shoot-outs and dates per tournament."""
    return matches.groupBy("tournament_name").agg(
        *named(
            total_matches="count(*)",
            **_SCORING_AGGREGATES,
            total_draws=_OUTCOME_AGGREGATES["draws"],
            penalty_shootouts="count_if(decided_by_penalties)",
            extra_time_matches="count_if(extra_time = 1)",
            start_date="min(match_date)",
            end_date="max(match_date)",
            draw_rate=percent("total_draws", "total_matches"),
        )
    )


def tournament_hosts(matches: DataFrame) -> DataFrame:
    """Return each tournament's host and its match, goal and team counts.

    The host is the country in which the most matches were played.
    """
    tournament_totals = (
        team_matches(matches)
        .groupBy("tournament_name")
        .agg(
            *named(
                total_matches="count_if(is_home)",
                total_goals="sum(goals_scored)",
                distinct_teams="count(DISTINCT team)",
            )
        )
    )
    country_counts = (
        matches.filter("country_name IS NOT NULL")
        .groupBy("tournament_name", *named(host_country="country_name"))
        .count()
    )
    hosts = first_per_key(
        country_counts, ["tournament_name"], [desc("count"), asc("host_country")]
    )
    return lookup_join(
        tournament_totals, hosts, ["tournament_name"], match_nulls=True
    ).select(
        "tournament_name",
        "total_matches",
        "total_goals",
        "host_country",
        "distinct_teams",
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Compute home advantage metrics by decade, stage and host country."""
    return matches.groupBy(
        *named(era=era("match_date")), "stage_name", "country_name"
    ).agg(
        *named(
            total_matches="count(*)",
            **_OUTCOME_AGGREGATES,
            total_home_goals="sum(home_goals)",
            total_away_goals="sum(away_goals)",
            avg_home_goals="total_home_goals / total_matches",
            avg_away_goals="total_away_goals / total_matches",
            home_win_rate=percent("home_wins", "total_matches"),
            away_win_rate=percent("away_wins", "total_matches"),
            draw_rate=percent("draws", "total_matches"),
            home_advantage_index=percent("home_wins - away_wins", "total_matches"),
        )
    )


def home_advantage_by_era(advantage_metrics: DataFrame) -> DataFrame:
    """Roll up `home_advantage` rows by decade, using ratios of sums rather than averaging rates."""
    return advantage_metrics.groupBy("era").agg(
        *named(
            match_count="sum(total_matches)",
            home_win_pct=percent("sum(home_wins)", "sum(total_matches)"),
            away_win_pct=percent("sum(away_wins)", "sum(total_matches)"),
        )
    )


def era_trends(matches: DataFrame) -> DataFrame:
    """Aggregate goals, outcomes and margins by decade. `distinct_teams` counts only home teams."""
    return matches.groupBy(*named(era=era("match_date"))).agg(
        *named(
            total_matches="count(*)",
            tournaments="count(DISTINCT tournament_name)",
            **_SCORING_AGGREGATES,
            **_OUTCOME_AGGREGATES,
            extra_time_matches="count_if(extra_time = 1)",
            penalty_shootouts="count_if(decided_by_penalties)",
            close_matches=f"count_if(goal_difference <= {CLOSE_MARGIN})",
            blowouts=f"count_if(goal_difference >= {BLOWOUT_MARGIN})",
            distinct_teams="count(DISTINCT home_team)",
            home_win_rate=percent("home_wins", "total_matches"),
            draw_rate=percent("draws", "total_matches"),
            penalty_rate=percent("penalty_shootouts", "total_matches"),
            close_match_rate=percent("close_matches", "total_matches"),
            blowout_rate=percent("blowouts", "total_matches"),
        )
    )
