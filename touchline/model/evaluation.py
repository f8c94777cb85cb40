"""Evaluation metrics for match outcome predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions import first_match, named, rows_of, text
from touchline.model.dataset import OUTCOMES
from touchline.model.examples import PREDICTION_COLUMNS, with_null_prediction
from touchline.model.registry import Model

# Clip probabilities to this minimum so that log loss stays finite when the true class has p = 0.
MIN_PROBABILITY = 1e-15


def predict_test_set(model: Model | None, labelled_df: DataFrame) -> DataFrame:
    """Return predictions and `actual` outcomes for the 'test' split; empty if `model` is None."""
    test_df = labelled_df.filter("split = 'test'")
    predictions = (
        model.predict(test_df)
        if model
        else with_null_prediction(test_df).filter("false")
    )
    return predictions.selectExpr(
        "match_id", "target_label AS actual", *PREDICTION_COLUMNS
    )


def predict_form_baseline(labelled_df: DataFrame) -> DataFrame:
    """Predict the 'test' split with a baseline rule: the team in better ten-match form wins."""
    win_conditions = {
        "home_win": "home_form_10_win_rate > away_form_10_win_rate",
        "away_win": "home_form_10_win_rate < away_form_10_win_rate",
    }
    return labelled_df.filter("split = 'test'").select(
        "match_id",
        *named(
            actual="target_label",
            predicted=first_match(win_conditions, otherwise="draw"),
        ),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix with per-class and overall metrics, one row per `actual` outcome.

    Metrics with a zero denominator are 0. With `by`, each group gets its own three rows.
    """
    confusion_counts = {
        f"{actual}_as_{predicted}": f"count_if(actual = '{actual}' AND predicted = '{predicted}')"
        for actual in OUTCOMES
        for predicted in OUTCOMES
    }
    class_metrics: dict[str, str] = {}
    for label in OUTCOMES:
        class_metrics[f"{label}_support"] = " + ".join(
            f"{label}_as_{predicted}" for predicted in OUTCOMES
        )
        class_metrics[f"{label}_guesses"] = " + ".join(
            f"{actual}_as_{label}" for actual in OUTCOMES
        )
        class_metrics[f"{label}_f1"] = _safe_divide(
            f"2 * {label}_as_{label}", f"{label}_support + {label}_guesses"
        )
    total = _sum_over_outcomes("{0}_support")
    overall_metrics = {
        "accuracy": _safe_divide(_sum_over_outcomes("{0}_as_{0}"), total),
        "macro_f1": _safe_divide(_sum_over_outcomes("{0}_f1"), str(len(OUTCOMES))),
        "weighted_f1": _safe_divide(_sum_over_outcomes("{0}_f1 * {0}_support"), total),
    }
    class_rows = rows_of(
        {
            "actual": text(label),
            "support": f"{label}_support",
            **{
                f"predicted_{predicted}": f"{label}_as_{predicted}"
                for predicted in OUTCOMES
            },
            "precision": _safe_divide(f"{label}_as_{label}", f"{label}_guesses"),
            "recall": _safe_divide(f"{label}_as_{label}", f"{label}_support"),
            "f1": f"{label}_f1",
        }
        for label in OUTCOMES
    )
    confusion_df = predictions.groupBy(*by).agg(*named(**confusion_counts))
    return confusion_df.select("*", *named(**class_metrics, **overall_metrics)).select(
        *by, class_rows, *overall_metrics
    )


def log_loss(predictions: DataFrame) -> float | None:
    """Return the mean negative log probability of `actual` outcomes, or None for empty input."""
    when_clauses = " ".join(f"WHEN '{label}' THEN p_{label}" for label in OUTCOMES)
    loss = f"-avg(ln(greatest(CASE actual {when_clauses} END, {MIN_PROBABILITY})))"
    return predictions.selectExpr(loss).first()[0]


def underdog_calibration(predictions: DataFrame, upsets: DataFrame) -> DataFrame:
    """Compare the observed underdog win rate (on goals) with the predicted rate per gap bucket."""
    underdog_is_home = "underdog = home_team"
    underdog_won = (
        f"if({underdog_is_home}, home_goals > away_goals, away_goals > home_goals)"
    )
    return (
        predictions.join(upsets, "match_id")
        .groupBy("gap_bucket")
        .agg(
            *named(
                match_count="count(*)",
                underdog_wins=f"count_if({underdog_won})",
                observed_rate="underdog_wins / match_count",
                predicted_rate=f"avg(if({underdog_is_home}, p_home_win, p_away_win))",
                calibration_gap="predicted_rate - observed_rate",
            )
        )
    )


def _sum_over_outcomes(template: str) -> str:
    return " + ".join(template.format(label) for label in OUTCOMES)


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
