"""Build and profile the labelled dataset for the match outcome model."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions import first_match, named, ratio, rows_of, text
from touchline.operators.stacking import union_by_name
from touchline.plans.match.form import team_form
from touchline.plans.match.records import head_to_head
from touchline.plans.match.views import MATCH_FEATURES

# Class labels in label index order, each mapped to the home team's result.
OUTCOMES = {"home_win": "W", "draw": "D", "away_win": "L"}
FIRST_TEST_YEAR = 2014

# Model features. A match's own goals are excluded because they would leak the target.
FEATURES = (
    "home_form_5_win_rate",
    "home_form_10_win_rate",
    "home_form_5_avg_goals",
    "home_days_rest",
    "away_form_5_win_rate",
    "away_form_10_win_rate",
    "away_form_5_avg_goals",
    "away_days_rest",
    "total_meetings",
    "h2h_team1_wins",
    "h2h_team2_wins",
)
FORM_FEATURES = tuple(name for name in FEATURES if name.startswith(("home_", "away_")))

# Derived from features that are most informative relative to each other: home-minus-away form
# differences, and the fraction of head-to-head meetings that had a winner.
_DIFFERENCE_FEATURES = (
    "home_form_5_win_rate - away_form_5_win_rate",
    "home_form_10_win_rate - away_form_10_win_rate",
    "home_form_5_avg_goals - away_form_5_avg_goals",
    "(h2h_team1_wins + h2h_team2_wins) / NULLIF(total_meetings, 0)",
)

_LABEL_EXPR = first_match(
    {label: f"home_result = '{result}'" for label, result in OUTCOMES.items()}
)
_LABEL_INDEX_EXPR = f"int(array_position(array({', '.join(map(text, OUTCOMES.values()))}), home_result) - 1)"


def match_features(matches: DataFrame) -> DataFrame:
    """Compute the `match_features` view directly from silver matches."""
    form_df = team_form(matches).select("*", *named(processed_at="timestamp(NULL)"))
    return MATCH_FEATURES.over(team_form=form_df, head_to_head=head_to_head(matches))


def get_model_inputs(features: Sequence[str]) -> dict[str, list[str]]:
    """Map each SQL expression that a tree can split on to the features it references.

    Includes the raw features plus derived features that a shallow tree could not learn itself.
    """
    dependencies = {
        expr: re.findall("[a-z][a-z0-9_]+", expr)
        for expr in (*features, *_DIFFERENCE_FEATURES)
    }
    return {
        expr: cols for expr, cols in dependencies.items() if set(cols) <= set(features)
    }


def training_set(
    matches: DataFrame,
    features: Sequence[str] = FEATURES,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Label the `match_features` rows with no null features and assign a train/test split by date.

    Splitting by date rather than at random prevents future data from leaking into training.
    """
    return matches.filter(_all_not_null(features)).select(
        "match_id",
        "match_date",
        *named(split=f"if({_before_year(first_test_year)}, 'train', 'test')"),
        *features,
        *named(target_label=_LABEL_EXPR, target_encoded=_LABEL_INDEX_EXPR),
    )


def class_balance(
    matches: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the class distribution for all `match_features` rows and for each split."""
    is_complete = _all_not_null(FEATURES)
    before_cutoff = _before_year(first_test_year)
    scopes = {
        "all": "true",
        "train": f"{is_complete} AND {before_cutoff}",
        "test": f"{is_complete} AND NOT {before_cutoff}",
    }
    counts = {
        f"{scope}_matches": f"count_if({condition})"
        for scope, condition in scopes.items()
    }
    counts |= {
        f"{scope}_{label}": f"count_if({condition} AND home_result = '{result}')"
        for scope, condition in scopes.items()
        for label, result in OUTCOMES.items()
    }
    return matches.agg(*named(**counts)).select(
        rows_of(
            {
                "scope": text(scope),
                "target_label": text(label),
                "match_count": f"{scope}_{label}",
                "share": ratio(f"{scope}_{label}", f"{scope}_matches", digits=3),
            }
            for scope in scopes
            for label in OUTCOMES
        )
    )


def feature_profile(matches: DataFrame) -> DataFrame:
    """Return each feature's null and non-null counts and Pearson correlation with the label index.

    The correlation uses only rows where the feature is non-null. It is null if the feature or the
    label is constant over those rows.
    """
    encoded_df = matches.select(*FEATURES, *named(outcome=_LABEL_INDEX_EXPR))
    # Add an all-null row, which affects no counts, so every feature is reported for empty input.
    padded_df = union_by_name(
        [encoded_df, matches.sparkSession.range(1).selectExpr("int(NULL) AS outcome")]
    )
    unpivoted_df = padded_df.select(
        "outcome",
        rows_of(
            {"feature": text(name), "value": f"double({name})"} for name in FEATURES
        ),
    )
    masked_outcome = "if(value IS NULL, NULL, outcome)"
    has_variance = (
        f"min(value) < max(value) AND min({masked_outcome}) < max({masked_outcome})"
    )
    pearson = f"try_divide(covar_pop(value, outcome), stddev_pop(value) * stddev_pop({masked_outcome}))"
    return unpivoted_df.groupBy("feature").agg(
        *named(
            null_count="count(outcome) - count(value)",
            filled_count="count(value)",
            correlation=f"if({has_variance}, {pearson}, NULL)",
        )
    )


def _all_not_null(features: Sequence[str]) -> str:
    return " AND ".join(f"{feature} IS NOT NULL" for feature in features)


def _before_year(year: int) -> str:
    return f"(match_date < DATE '{year}-01-01')"
