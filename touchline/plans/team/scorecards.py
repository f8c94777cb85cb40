"""Team scorecards for scoring, discipline, tactics and shoot-outs, built from flagged events.

`matches_played` usually counts the matches in which the team had an event of that kind. If it is
0 because every `match_id` is null, the per-match ratio, the score and their ranks are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from touchline.functions import first_match, named, ratio
from touchline.operators.latest import first_per_key, latest_per_key
from touchline.operators.lookup import lookup_join
from touchline.operators.ranking import Rank
from touchline.operators.scorecard import (
    classify_score,
    build_scorecard,
    weighted_score,
)
from touchline.operators.stacking import union_by_name
from touchline.plans.match.perspectives import team_matches
from touchline.plans.match.records import MIN_RANKED_MATCHES
from touchline.plans.team.flags import EARLY_GOAL_MINUTE

ALL_TIME_KEYS = ("team_name", "team_code")
PER_YEAR_KEYS = ("team_id", "team_name", "team_code", "year")

# Metric weights for the three composite scores.
AGGRESSION_WEIGHTS = {
    "yellow_cards": 1,
    "red_cards": 3,
    "early_fouls": 1.5,
    "cards_per_match": 2,
}
TACTICAL_WEIGHTS = {
    "early_substitutions": 1.5,
    "late_substitutions": 1,
    "subs_per_match": 2,
}
CLINICAL_WEIGHTS = {"penalty_conversion_rate": 5, "penalties_per_match": 2}

# Minimum aggression score or conversion rate for each class label.
DISCIPLINE_CLASSES = {"Highly Aggressive": 15, "Moderate": 8}
CLINICAL_CLASSES = {"Highly Clinical": 0.85, "Average": 0.65}

_MATCHES_PLAYED = "count(DISTINCT match_id)"
_DATE_RANGE = {
    "first_match_date": "min(match_date)",
    "last_match_date": "max(match_date)",
}
_CARD_AGGREGATES = {
    "yellow_cards": "sum(is_yellow_card)",
    "red_cards": "sum(is_red_card)",
}
_FOUL_AGGREGATES = {
    "total_fouls": "count(*)",
    "matches_played": _MATCHES_PLAYED,
    "early_fouls": "sum(is_early_booking)",
    "late_fouls": "sum(is_late_booking)",
}
_PENALTY_AGGREGATES = {
    "total_penalties": "count(*)",
    "penalties_scored": "sum(is_penalty_scored)",
    "penalties_missed": "sum(is_penalty_missed)",
    "matches_played": _MATCHES_PLAYED,
}
_PENALTY_RATIOS = {
    "penalty_conversion_rate": ratio("penalties_scored", "total_penalties"),
    "penalties_per_match": ratio("total_penalties", "matches_played"),
}


def goals_ranking(goals: DataFrame) -> DataFrame:
    """Rank all teams by the goals credited to them."""
    rank_specs = {"is_top_team": Rank("rank", "total_goals", dense=True)}
    return build_scorecard(
        goals, ALL_TIME_KEYS, {"total_goals": "count(*)"}, {}, rank_specs
    )


def goal_efficiency(
    goals: DataFrame, matches: DataFrame, min_matches: int = MIN_RANKED_MATCHES
) -> DataFrame:
    """Rank teams by goals per match, with counts of early goals, penalties and own goals.

    Here `matches_played` counts every silver match in a tournament with goal data, including
    goalless matches. Teams with fewer than `min_matches` are excluded. Goal rows are deduplicated.
    """
    goal_conditions = {
        "total_goals": "true",
        "early_goals": f"minute_regulation <= {EARLY_GOAL_MINUTE}",
        "penalty_goals": "penalty = 1",
        "own_goals": "own_goal = 1",
    }
    goal_counts = (
        goals.select("key_id", "match_id", "team_id", *named(**goal_conditions))
        .distinct()
        .groupBy("match_id", "team_id")
        .agg(*named(**{name: f"count_if({name})" for name in goal_conditions}))
    )
    eligible_matches = lookup_join(
        matches, goals.select("tournament_id").distinct(), ["tournament_id"], "semi"
    )
    team_totals = (
        lookup_join(
            team_matches(eligible_matches), goal_counts, ["match_id", "team_id"]
        )
        .groupBy(*named(team_name="team"), "team_code")
        .agg(
            *named(
                matches_played="count(*)",
                **{name: f"coalesce(sum({name}), 0)" for name in goal_conditions},
            )
        )
        .filter(f"matches_played >= {min_matches}")
    )
    aggregates = {
        name: f"sum({name})"
        for name in ["total_goals", "matches_played", *goal_conditions]
    }
    derived_exprs = {"goals_per_match": ratio("total_goals", "matches_played")}
    rank_specs = {"is_most_efficient_team": Rank("rank", "goals_per_match", dense=True)}
    return build_scorecard(
        team_totals, ALL_TIME_KEYS, aggregates, derived_exprs, rank_specs
    )


def top_team_per_year(goals: DataFrame) -> DataFrame:
    """Return the top-scoring team in each year, breaking ties by ascending name, then code."""
    yearly_totals = goals.groupBy("year", *ALL_TIME_KEYS).agg(
        *named(total_goals="count(*)", matches_played=_MATCHES_PLAYED)
    )
    sort_order = [desc("total_goals"), *map(asc_nulls_last, ALL_TIME_KEYS)]
    return first_per_key(yearly_totals, ["year"], sort_order)


def discipline_per_year(bookings: DataFrame) -> DataFrame:
    """Score aggression per team and year, ranking across all years in both directions."""
    red_card_aggregates = {
        "direct_red_cards": "sum(is_direct_red)",
        "indirect_red_cards": "sum(is_indirect_red)",
    }
    return _build_discipline_scorecard(
        bookings,
        PER_YEAR_KEYS,
        _CARD_AGGREGATES | red_card_aggregates | _FOUL_AGGREGATES | _DATE_RANGE,
        "rank",
    )


def discipline_all_time(bookings: DataFrame) -> DataFrame:
    """Score each team's aggression over all its bookings, ranking in both directions."""
    scorecard = _build_discipline_scorecard(
        bookings, ALL_TIME_KEYS, _CARD_AGGREGATES | _FOUL_AGGREGATES, "aggression_rank"
    )
    flag_cols = ["is_most_aggressive_team", "is_most_disciplined_team"]
    return scorecard.select(*scorecard.drop(*flag_cols).columns, *flag_cols)


def _build_discipline_scorecard(
    bookings: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, str],
    aggression_rank_col: str,
) -> DataFrame:
    derived_exprs = {
        "total_cards": "yellow_cards + red_cards",
        "cards_per_match": ratio("total_cards", "matches_played"),
        "aggression_score": weighted_score(AGGRESSION_WEIGHTS),
        "discipline_type": classify_score(
            "aggression_score", DISCIPLINE_CLASSES, "Disciplined Team"
        ),
    }
    rank_specs = {
        "is_most_aggressive_team": Rank(
            aggression_rank_col, "aggression_score", dense=True
        ),
        "is_most_disciplined_team": Rank(
            "discipline_rank", "aggression_score", lowest_first=True, dense=True
        ),
    }
    return build_scorecard(bookings, group_keys, aggregates, derived_exprs, rank_specs)


def tactics_per_year(substitutions: DataFrame) -> DataFrame:
    """Score substitution frequency and timing per team and year.

    Each substitution counts twice, once for the player going off and once for the one coming on.
    """
    aggregates = {
        "total_substitutions": "count(*)",
        "matches_played": _MATCHES_PLAYED,
        "early_substitutions": "sum(is_early_sub)",
        "late_substitutions": "sum(is_late_sub)",
        "players_in": "sum(is_player_in)",
        "players_out": "sum(is_player_out)",
    }
    style_conditions = {
        "Aggressive Manager": "early_substitutions > late_substitutions",
        "Defensive Manager": "early_substitutions < late_substitutions",
    }
    derived_exprs = {
        "subs_per_match": ratio("total_substitutions", "matches_played"),
        "tactical_score": weighted_score(TACTICAL_WEIGHTS),
        "tactical_type": first_match(style_conditions, otherwise="Balanced Strategy"),
    }
    rank_specs = {"is_best_tactical_team": Rank("rank", "tactical_score", dense=True)}
    return build_scorecard(
        substitutions,
        PER_YEAR_KEYS,
        aggregates | _DATE_RANGE,
        derived_exprs,
        rank_specs,
    )


def penalties_per_year(kicks: DataFrame) -> DataFrame:
    """Score shoot-outs per team and year, flagging the top score and lowest conversion rate."""
    derived_exprs = {
        "clinical_score": weighted_score(CLINICAL_WEIGHTS),
        "clinical_type": classify_score(
            "penalty_conversion_rate", CLINICAL_CLASSES, "Wasteful"
        ),
    }
    rank_specs = {
        "is_best_clinical_team": Rank("rank", "clinical_score", dense=True),
        "is_most_wasteful_team": Rank(
            "waste_rank", "penalty_conversion_rate", lowest_first=True, dense=True
        ),
    }
    return build_scorecard(
        kicks,
        PER_YEAR_KEYS,
        _PENALTY_AGGREGATES | _DATE_RANGE,
        _PENALTY_RATIOS | derived_exprs,
        rank_specs,
    )


def penalties_all_time(kicks: DataFrame) -> DataFrame:
    """Rank all teams by shoot-out kicks taken and compute their conversion rates."""
    rank_specs = {
        "is_most_penalty_team": Rank("penalty_rank", "total_penalties", dense=True)
    }
    return build_scorecard(
        kicks, ALL_TIME_KEYS, _PENALTY_AGGREGATES, _PENALTY_RATIOS, rank_specs
    )


def team_profile(
    teams: DataFrame,
    goals: DataFrame,
    substitutions: DataFrame,
    bookings: DataFrame,
    kicks: DataFrame,
) -> DataFrame:
    """Return each team in `teams` with metrics aggregated by `team_id`, across name changes.

    The four kinds of flagged events are unioned and aggregated in one shuffle.
    """
    events = union_by_name(
        [
            goals.selectExpr(
                "team_id", "1 AS total_goals", "is_early_goal AS early_goals"
            ),
            substitutions.selectExpr("team_id", "is_player_in AS players_in"),
            bookings.selectExpr(
                "team_id", "is_yellow_card AS yellow_cards", "is_red_card AS red_cards"
            ),
            kicks.selectExpr(
                "team_id", "1 AS total_penalties", "is_penalty_scored AS scored"
            ),
        ]
    )
    metric_cols = events.columns[1:]
    totals = events.groupBy("team_id").agg(
        *named(**{name: f"sum({name})" for name in metric_cols})
    )
    return (
        latest_per_key(teams, ["team_id"], ["key_id"])
        .select(
            "team_id", "team_name", "team_code", "region_name", "confederation_name"
        )
        .join(totals, "team_id", "left")
        .fillna(0, metric_cols)
        .select("*", *named(penalty_conversion_rate=ratio("scored", "total_penalties")))
        .drop("scored")
    )
