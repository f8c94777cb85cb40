"""All-time team and head-to-head statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from touchline.functions import first_match, named, percent, ratio, text
from touchline.operators.ranking import Rank, with_ranks
from touchline.plans.match.perspectives import (
    WIN_POINTS,
    head_to_head_matches,
    team_matches,
)
from touchline.session import materialize

MIN_RANKED_MATCHES = 5
HALF_LIFE_DAYS = 3650

# Case-sensitive keywords for each stage category. The first matching category is used,
# so a 'third-place final' is classified as a final.
STAGE_KEYWORDS = {
    "group_stage": ("group",),
    "round_of_16": ("round of 16",),
    "quarter_final": ("quarter",),
    "semi_final": ("semi",),
    "final": ("final",),
    "third_place": ("third", "play-off"),
}
OTHER_STAGE = "other_knockout"
LATE_KNOCKOUT_STAGES = ("quarter_final", "semi_final", "final")


def team_performance(matches: DataFrame) -> DataFrame:
    """Aggregate results by team and team code, with a home and away split."""
    return (
        team_matches(matches)
        .groupBy("team", "team_code")
        .agg(
            *named(
                total_matches="count(*)",
                total_wins="count_if(result = 'W')",
                total_draws="count_if(result = 'D')",
                total_losses="count_if(result = 'L')",
                win_rate=percent("total_wins", "total_matches"),
                total_goals_scored="sum(goals_scored)",
                total_goals_conceded="sum(goals_conceded)",
                goal_difference="total_goals_scored - total_goals_conceded",
                home_matches="count_if(is_home)",
                home_wins="count_if(is_home AND result = 'W')",
                away_matches="total_matches - home_matches",
                away_wins="total_wins - home_wins",
            )
        )
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Aggregate results for each pair of teams that has met, regardless of who was at home."""
    return (
        head_to_head_matches(matches)
        .groupBy("team_1", "team_2")
        .agg(
            *named(
                total_meetings="count(*)",
                team_1_wins="count_if(team_1_won)",
                team_2_wins="count_if(team_2_won)",
                draws="total_meetings - team_1_wins - team_2_wins",
                team_1_total_goals="sum(team_1_goals)",
                team_2_total_goals="sum(team_2_goals)",
                first_meeting="min(match_date)",
                last_meeting="max(match_date)",
                tournaments_faced="count(DISTINCT tournament_name)",
            )
        )
    )


def stage_performance(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results by stage category."""
    category = first_match(
        {
            name: " OR ".join(
                f"contains(stage_name, {text(keyword)})" for keyword in keywords
            )
            for name, keywords in STAGE_KEYWORDS.items()
        },
        otherwise=OTHER_STAGE,
    )
    totals = (
        team_matches(matches)
        .groupBy("team", "team_code", *named(stage_category=category))
        .agg(
            *named(
                matches_played="count(*)",
                wins="count_if(result = 'W')",
                draws="count_if(result = 'D')",
                losses="count_if(result = 'L')",
                goals_scored="sum(goals_scored)",
                goals_conceded="sum(goals_conceded)",
                points="sum(points)",
                tournaments_at_stage="count(DISTINCT tournament_name)",
            )
        )
    )
    return totals.select(
        "*",
        *named(
            win_rate=percent("wins", "matches_played"),
            goals_per_match=ratio("goals_scored", "matches_played"),
            goals_conceded_per_match=ratio("goals_conceded", "matches_played"),
        ),
    )


def knockout_specialists(
    stage_stats: DataFrame, top_n: int = 10, min_matches: int = MIN_RANKED_MATCHES
) -> DataFrame:
    """Return the top teams by win rate from the quarter-finals on, given `stage_performance` rows.

    A stage counts for a team only if the team played at least `min_matches` in it.
    """
    eligible = stage_stats.filter(
        col("stage_category").isin(*LATE_KNOCKOUT_STAGES)
    ).filter(f"matches_played >= {min_matches}")
    knockout_stats = eligible.groupBy("team").agg(
        *named(
            knockout_matches="sum(matches_played)",
            knockout_wins="sum(wins)",
            knockout_win_rate=percent("knockout_wins", "knockout_matches"),
        )
    )
    return knockout_stats.orderBy(desc("knockout_win_rate"), "team").limit(top_n)


def attack_and_defence(
    matches: DataFrame, min_matches: int = MIN_RANKED_MATCHES
) -> DataFrame:
    """Rank teams by goals scored and by goals conceded per match."""
    goal_averages = (
        team_performance(matches)
        .filter(f"total_matches >= {min_matches}")
        .select(
            "team",
            "team_code",
            *named(
                matches_played="total_matches",
                goals_per_match=ratio("total_goals_scored", "total_matches"),
                goals_conceded_per_match=ratio("total_goals_conceded", "total_matches"),
            ),
        )
    )
    attack_rank = Rank("attack_rank", "goals_per_match", dense=True)
    defence_rank = Rank(
        "defence_rank", "goals_conceded_per_match", lowest_first=True, dense=True
    )
    return with_ranks(materialize(goal_averages), [attack_rank, defence_rank])


def decayed_form(
    matches: DataFrame, as_of: date, half_life_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute each team's form before `as_of`, halving a match's weight every `half_life_days`."""
    weighted = team_matches(matches.filter(f"match_date < DATE '{as_of}'")).select(
        "*",
        *named(
            weight=f"pow(0.5D, datediff(DATE '{as_of}', match_date) / {half_life_days})"
        ),
    )
    return weighted.groupBy("team").agg(
        *named(
            match_count="count(*)",
            total_weight="sum(weight)",
            points_per_match=f"least(sum(weight * points) / total_weight, {WIN_POINTS})",
            goals_scored_per_match="sum(weight * goals_scored) / total_weight",
            goals_conceded_per_match="sum(weight * goals_conceded) / total_weight",
        )
    )
