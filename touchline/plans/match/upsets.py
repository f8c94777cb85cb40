"""Upset analysis: favourites, underdogs and upset rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import era, first_match, flag, named, percent, text
from touchline.operators.lookup import lookup_join
from touchline.plans.match.form import team_history
from touchline.plans.match.perspectives import team_matches
from touchline.plans.match.silver import NO_WINNER

# Maps each win rate gap bucket to its inclusive upper bound, in percentage points.
GAP_BUCKETS = {"0-5%": 5, "5-10%": 10, "10-20%": 20, "20-30%": 30, "30%+": 100}


def upset_analysis(matches: DataFrame) -> DataFrame:
    """Label each match with its favourite and underdog based on career win rate.

    Career rates include all of a team's matches, even those played later. For point-in-time
    rates, see `prior_upset_analysis`.
    """
    career_rates = (
        team_matches(matches)
        .groupBy("team")
        .agg(*named(win_rate=percent("count_if(result = 'W')", "count(*)")))
    )
    with_rates = matches
    for side in ("home", "away"):
        side_rates = career_rates.withColumnRenamed(
            "win_rate", f"{side}_career_win_rate"
        )
        with_rates = lookup_join(with_rates, side_rates, {"team": f"{side}_team"})
    return _with_upset_columns(
        with_rates, "home_career_win_rate", "away_career_win_rate"
    ).select(
        *("match_id", "match_date", "tournament_name", "stage_name"),
        *named(era=era("match_date")),
        *(
            "home_team",
            "away_team",
            "home_goals",
            "away_goals",
            "winner",
            "favorite",
            "underdog",
        ),
        *(
            "home_career_win_rate",
            "away_career_win_rate",
            "win_rate_gap",
            "gap_bucket",
            "is_upset",
        ),
        *named(is_draw=f"winner = '{NO_WINNER}'"),
    )


def prior_upset_analysis(matches: DataFrame) -> DataFrame:
    """Label each match with its favourite based on win rates from prior matches only.

    The favourite is null if either team is playing its first match.
    """
    history = team_history(matches).running(
        totals={"played": "1", "won": flag("result = 'W'")}
    )
    win_rate_expr = percent("won", "played")
    with_rates = history.rows.groupBy(
        "match_id",
        "winner",
        *named(
            home_team="if(is_home, team, opponent)",
            away_team="if(is_home, opponent, team)",
        ),
    ).agg(
        *named(
            home_prior_win_rate=f"max(if(is_home, {win_rate_expr}, NULL))",
            away_prior_win_rate=f"max(if(is_home, NULL, {win_rate_expr}))",
        )
    )
    return _with_upset_columns(
        with_rates, "home_prior_win_rate", "away_prior_win_rate"
    ).select(
        *("match_id", "home_prior_win_rate", "away_prior_win_rate"),
        *("favorite", "win_rate_gap", "gap_bucket", "is_upset"),
    )


def upset_summary(upsets: DataFrame) -> DataFrame:
    """Compute the upset rate per gap bucket.

    Use `bucket_order` as the sort key, since the labels don't sort numerically.
    """
    labels = ", ".join(map(text, GAP_BUCKETS))
    return upsets.groupBy("gap_bucket").agg(
        *named(
            bucket_order=f"int(array_position(array({labels}), gap_bucket))",
            total_matches="count(*)",
            upsets="count_if(is_upset)",
            upset_rate_pct=percent("upsets", "total_matches"),
        )
    )


def _with_upset_columns(
    matches: DataFrame, home_rate_col: str, away_rate_col: str
) -> DataFrame:
    """Add the favourite, underdog, win rate gap, gap bucket and upset flag.

    The home team is the favourite on a tie. All added columns are null if either rate is null.
    """
    is_home_favorite = f"{home_rate_col} >= {away_rate_col}"
    return matches.select(
        "*",
        *named(
            favorite=f"CASE {is_home_favorite} WHEN true THEN home_team WHEN false THEN away_team END",
            underdog=f"CASE {is_home_favorite} WHEN true THEN away_team WHEN false THEN home_team END",
            win_rate_gap=f"rint(10 * abs({home_rate_col} - {away_rate_col})) / 10",
            gap_bucket=first_match(
                {
                    label: f"win_rate_gap <= {bound}"
                    for label, bound in GAP_BUCKETS.items()
                }
            ),
            is_upset="winner = underdog AND win_rate_gap > 0",
        ),
    )
