"""Pre-match features: form, streaks and head-to-head history.

Each team's matches are ordered by date, then by match id. A match's features never include the
match itself, so they can be used for model training without target leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import flag, named, percent, ratio, rows_of, text
from touchline.operators.asof import asof_join
from touchline.operators.history import History
from touchline.plans.match.perspectives import (
    DRAW_POINTS,
    WIN_POINTS,
    head_to_head_matches,
    team_matches,
)

SHORT_FORM = 5
LONG_FORM = 10
MATCH_ORDER = ("match_date", "match_id")

# Map a team pair's prior wins to the home and away teams of a match or fixture.
PRIOR_WINS_BY_SIDE = {
    "prior_home_team_wins": "if(home_team = team_1, prior_team_1_wins, prior_team_2_wins)",
    "prior_away_team_wins": "if(home_team = team_1, prior_team_2_wins, prior_team_1_wins)",
}

_FORM_SUMS = {
    "wins": flag("result = 'W'"),
    "draws": flag("result = 'D'"),
    "goals_scored": "goals_scored",
    "goals_conceded": "goals_conceded",
}


def team_history(matches: DataFrame) -> History:
    """Return each team's silver matches in chronological order."""
    return History.of(team_matches(matches), ["team"], MATCH_ORDER)


def team_form(
    matches: DataFrame, short: int = SHORT_FORM, long: int = LONG_FORM
) -> DataFrame:
    """Compute each team's rolling pre-match form over its previous `short` and `long` matches.

    For a team's first match, the match counts are 0 and the other lookback columns are null.
    """
    history = (
        team_history(matches)
        .trailing(
            {
                f"form_{window_size}_{name}": (expr, window_size)
                for window_size in (short, long)
                for name, expr in _FORM_SUMS.items()
            }
        )
        .running(
            totals={"earlier": "1"},
            latest={"prev_date": "match_date", "prev_result": "result"},
        )
    )
    averages = {
        f"form_{short}_avg_{metric}": ratio(
            f"form_{short}_{metric}", f"least(earlier, {short})"
        )
        for metric in ("goals_scored", "goals_conceded")
    }
    return history.rows.select(
        *(
            "team",
            "team_code",
            "match_id",
            "match_date",
            "tournament_name",
            "stage_name",
        ),
        *("opponent", "is_home", "goals_scored", "goals_conceded", "result", "points"),
        *named(
            team_match_number="int(earlier + 1)",
            days_since_last_match="datediff(match_date, prev_date)",
            **_form_columns(short),
            **averages,
            **_form_columns(long),
        ),
        "prev_result",
    )


def _form_columns(window_size: int) -> dict[str, str]:
    prefix = f"form_{window_size}"
    match_count = f"least(earlier, {window_size})"
    return {
        f"{prefix}_matches": match_count,
        f"{prefix}_wins": f"{prefix}_wins",
        f"{prefix}_draws": f"{prefix}_draws",
        f"{prefix}_losses": f"{match_count} - {prefix}_wins - {prefix}_draws",
        f"{prefix}_points": f"{WIN_POINTS} * {prefix}_wins + {DRAW_POINTS} * {prefix}_draws",
        f"{prefix}_win_rate": percent(f"{prefix}_wins", match_count),
        f"{prefix}_goals_scored": f"{prefix}_goals_scored",
        f"{prefix}_goals_conceded": f"{prefix}_goals_conceded",
    }


def current_form(team_results: DataFrame) -> DataFrame:
    """Compute each team's form after its latest match from all of its `team_matches` rows.

    Only counts and each partition's last few matches per team are shuffled.
    """
    recency = (
        "row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC)"
    )
    recent = team_results.select("*", *named(recency=recency)).filter(
        f"recency <= {LONG_FORM}"
    )
    in_short_window = f"recency <= {SHORT_FORM}"
    form = recent.groupBy("team").agg(
        *named(
            last_match_id="min_by(match_id, recency)",
            last_match_date="max(match_date)",
            form_5_points=f"sum(if({in_short_window}, points, 0))",
            form_5_win_rate=percent(
                f"count_if({in_short_window} AND result = 'W')",
                f"count_if({in_short_window})",
            ),
            form_10_win_rate=percent("count_if(result = 'W')", "count(*)"),
        )
    )
    return (
        team_results.groupBy("team")
        .agg(*named(total_matches="count(*)"))
        .join(form, "team")
    )


def team_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's same-result streak and unbeaten streak before every match.

    A streak starts after the last result that breaks it, so only the positions of the latest
    win, draw and loss are needed, regardless of the streak's length.
    """
    positions = {
        f"last_{result}": f"if(result = '{result}', earlier + 1, NULL)"
        for result in "WDL"
    }
    history = (
        team_history(matches)
        .running(totals={"earlier": "1"})
        .running(latest={"streak_result": "result", **positions})
    )
    break_positions = ", ".join(
        f"if(streak_result = '{result}', 0, last_{result})" for result in "WDL"
    )
    return history.rows.select(
        "team",
        "match_id",
        "streak_result",
        *named(
            streak_length=f"earlier - greatest(0, {break_positions})",
            unbeaten_length="earlier - coalesce(last_L, 0)",
        ),
    )


def head_to_head_history(matches: DataFrame) -> DataFrame:
    """Return `head_to_head_matches` rows with the team pair's record before each match."""
    history = History.of(
        head_to_head_matches(matches), ["team_1", "team_2"], MATCH_ORDER
    )
    return history.running(
        totals={
            "prior_meetings": "1",
            "prior_team_1_wins": flag("team_1_won"),
            "prior_team_2_wins": flag("team_2_won"),
        },
        latest={"last_meeting": "match_date"},
    ).rows


def prior_head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record of the home and away teams before each match."""
    return head_to_head_history(matches).select(
        *("match_id", "match_date", "home_team", "away_team", "prior_meetings"),
        *named(
            **PRIOR_WINS_BY_SIDE,
            prior_draws="prior_meetings - prior_team_1_wins - prior_team_2_wins",
        ),
        "last_meeting",
    )


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into two rows, each with a `side` and its trimmed `team` name."""
    sides = rows_of(
        {"side": text(side), "team": f"trim({side}_team_name)"}
        for side in ("home", "away")
    )
    return fixtures.select("fixture_id", sides, "fixture_date")


def fixture_form(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Join both teams in each fixture to their latest `team_form` row as of the fixture date."""
    features = form.selectExpr(
        "team",
        "match_id AS feature_match_id",
        "match_date AS feature_date",
        "form_5_win_rate",
        "form_10_win_rate",
        "form_5_avg_goals_scored",
    )
    return asof_join(
        fixture_sides(fixtures),
        features,
        keys=["team"],
        probe_time="fixture_date",
        fact_time="feature_date",
        tie_break="feature_match_id",
    )
