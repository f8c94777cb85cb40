"""Forecast scheduled fixtures using only data available before each fixture's date.

The all-time head-to-head record includes the match being predicted, which leaks the target and is
unavailable for an unplayed fixture. The forecast model is therefore trained on prior meetings only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.functions import flag, named, percent, ratio
from touchline.model import dataset, forest, tuning
from touchline.model.dataset import FIRST_TEST_YEAR, FORM_FEATURES
from touchline.model.examples import PREDICTION_COLUMNS, with_null_prediction
from touchline.model.forest import ForestSettings, OutcomeModel
from touchline.operators.asof import asof_join
from touchline.operators.lookup import prevent_broadcast
from touchline.operators.sieve import split_by_bloom_filter
from touchline.plans.match import form
from touchline.plans.match.form import LONG_FORM, PRIOR_WINS_BY_SIDE, SHORT_FORM
from touchline.plans.match.perspectives import with_team_pair
from touchline.session import materialize, run_concurrently

PAIR_FEATURES = ("prior_meetings", *PRIOR_WINS_BY_SIDE)
FORECAST_FEATURES = (*FORM_FEATURES, *PAIR_FEATURES)


def forecast(
    fixtures: DataFrame, matches: DataFrame, cutoff_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on materialized silver matches before `cutoff_year` and predict fixtures from then on.

    Predictions are null unless the fixture has two distinct teams that both have prior matches.
    """
    upcoming_df = fixtures.filter(f"fixture_date >= DATE '{cutoff_year}-01-01'")
    model, features_df = run_concurrently(
        matches.sparkSession,
        lambda: train(materialize(training_set(matches, cutoff_year))),
        lambda: materialize(build_fixture_features(upcoming_df, matches)),
    )
    predictions = (
        model.predict(features_df) if model else with_null_prediction(features_df)
    )
    prediction_exprs = {
        name: f"if(home_team <> away_team, {name}, NULL)" for name in PREDICTION_COLUMNS
    }
    return predictions.select(
        "fixture_id",
        "home_history",
        "away_history",
        "prior_meetings",
        *named(**prediction_exprs),
    )


def train(labelled_df: DataFrame) -> OutcomeModel | None:
    """Fit the forecast model on a materialized training set.

    Before a match, a draw is rarely the most likely outcome, so an unweighted forest would never
    predict one. Class weights are therefore tuned on the most recent training years.
    """
    weights = tuning.tune_class_weights(labelled_df, FORECAST_FEATURES)
    return forest.train(
        labelled_df, FORECAST_FEATURES, ForestSettings(class_weights=weights)
    )


def training_set(
    matches: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return labelled matches with the forecast features."""
    h2h_df = form.prior_head_to_head(matches).select("match_id", *PAIR_FEATURES)
    # Blank out these unused columns: the view groups by them, so their values would be shuffled.
    blanked_df = matches.withColumns(
        dict.fromkeys(("tournament_name", "stage_name"), lit(""))
    )
    features_df = dataset.match_features(blanked_df).join(
        prevent_broadcast(h2h_df), "match_id"
    )
    return dataset.training_set(features_df, FORECAST_FEATURES, first_test_year)


def build_fixture_features(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute point-in-time forecast features as of each fixture's date.

    Only matches on earlier dates are used. `home_history` and `away_history` count them per team.
    """
    min_epoch_day = fixtures.selectExpr(
        "coalesce(unix_date(min(fixture_date)), 0)"
    ).first()[0]
    side_form_df = _join_latest_prior_state(
        form.fixture_sides(fixtures), _post_match_form(matches, min_epoch_day), ["team"]
    )
    feature_exprs = {
        "history": "coalesce(played, 0)",
        "form_5_win_rate": "form_5_win_rate",
        "form_10_win_rate": "form_10_win_rate",
        "form_5_avg_goals": "form_5_avg_goals",
        "days_rest": "datediff(fixture_date, match_date)",
    }
    pivot_exprs = {
        f"{side}_{name}": f"max(if(side = '{side}', {expr}, NULL))"
        for side in ("home", "away")
        for name, expr in feature_exprs.items()
    }
    form_df = side_form_df.groupBy("fixture_id").agg(*named(**pivot_exprs))

    matchups_df = fixtures.select(
        "fixture_id",
        "fixture_date",
        *named(home_team="trim(home_team_name)", away_team="trim(away_team_name)"),
    )
    keyed_matchups_df = with_team_pair(matchups_df)
    join_keys = ["team_1", "team_2"]
    _, candidates_df = split_by_bloom_filter(
        with_team_pair(matches), keyed_matchups_df.select(*join_keys)
    )
    joined_df = _join_latest_prior_state(
        keyed_matchups_df,
        _post_match_head_to_head(candidates_df.drop(*join_keys)),
        join_keys,
    )
    h2h_df = joined_df.select(
        *matchups_df.columns, "prior_meetings", *named(**PRIOR_WINS_BY_SIDE)
    )
    return form_df.join(h2h_df.fillna(0, list(PAIR_FEATURES)), "fixture_id")


def _join_latest_prior_state(
    fixtures: DataFrame, states: DataFrame, keys: list[str]
) -> DataFrame:
    # The as-of join counts and slices the states before joining; materialize to avoid recomputation.
    materialized_df = materialize(states)
    return asof_join(
        fixtures,
        materialized_df,
        keys,
        "fixture_date",
        "match_date",
        "match_id",
        inclusive=False,
    )


def _post_match_form(matches: DataFrame, min_epoch_day: int) -> DataFrame:
    """Return each team's form after each match, which is its form going into the next one.

    All matches contribute, but rows superseded before `min_epoch_day` are omitted from the output.
    """
    win_flag = flag("result = 'W'")
    history = (
        form.team_history(matches)
        .trailing(
            {
                "short_wins": (win_flag, SHORT_FORM - 1),
                "short_goals": ("goals_scored", SHORT_FORM - 1),
                "long_wins": (win_flag, LONG_FORM - 1),
            }
        )
        .running(totals={"earlier": "1"})
    )
    short_window_size = f"least(played, {SHORT_FORM})"
    long_window_size = f"least(played, {LONG_FORM})"
    return history.rows_in_force(f"unix_date(match_date) < {min_epoch_day}").select(
        *("team", "match_id", "match_date"),
        *named(
            played="earlier + 1",
            form_5_win_rate=percent(
                f"coalesce(short_wins, 0) + {win_flag}", short_window_size
            ),
            form_10_win_rate=percent(
                f"coalesce(long_wins, 0) + {win_flag}", long_window_size
            ),
            form_5_avg_goals=ratio(
                "coalesce(short_goals, 0) + goals_scored", short_window_size
            ),
        ),
    )


def _post_match_head_to_head(matches: DataFrame) -> DataFrame:
    """Return each team pair's cumulative head-to-head record after each meeting."""
    return form.head_to_head_history(matches).select(
        *("team_1", "team_2", "match_id", "match_date"),
        *named(
            prior_meetings="prior_meetings + 1",
            prior_team_1_wins=f"prior_team_1_wins + {flag('team_1_won')}",
            prior_team_2_wins=f"prior_team_2_wins + {flag('team_2_won')}",
        ),
    )
