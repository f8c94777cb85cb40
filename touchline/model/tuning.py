"""Hyperparameter search for the random forest, maximising macro F1.

Trials are fitted on the early training years and validated on the later ones, so the test years
never leak into the search. Each trial trains its own forest, reproducible from its settings.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from touchline.functions import named
from touchline.model import forest
from touchline.model.dataset import FEATURES
from touchline.model.evaluation import classification_report
from touchline.model.examples import argmax_outcome
from touchline.model.forest import ForestSettings, VotePredictor
from touchline.session import parallel_map

FIRST_VALIDATION_YEAR = 2010
TRIALS = 30
# Each concurrent fit caches its own sampled copy of the rows.
PARALLEL_FITS = 8

# The (min, max) search range of each hyperparameter.
SEARCH_RANGES = {
    "max_depth": (3, 8),
    "trees": (100, 500),
    "row_share": (0.6, 1.0),
    "feature_share": (0.5, 1.0),
    "min_leaf_weight": (1, 7),
}
TREE_STEP = 50
CLASS_WEIGHTS = [
    (1.0, draw / 5, away / 5) for draw in range(5, 16) for away in range(5, 11)
]
# With this many validation rows, the best weights shrink halfway to 1 on a log scale.
WEIGHT_SHRINKAGE_ROWS = 200


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its validation result."""

    number: int
    settings: ForestSettings
    fit_rows: int
    validation_rows: int
    validation_macro_f1: float


def sample_hyperparameters(
    trials: int = TRIALS, seed: int = 42
) -> list[ForestSettings]:
    """Sample a Latin hypercube of settings: each range is covered evenly and shuffled independently.

    Tree counts are spaced on a log scale, since additional trees have diminishing returns.
    """
    rng = random.Random(seed)
    steps = [step / max(trials - 1, 1) for step in range(trials)]
    samples = {}
    for name, (low, high) in SEARCH_RANGES.items():
        if name == "trees":
            values = [
                TREE_STEP * round(low * (high / low) ** step / TREE_STEP)
                for step in steps
            ]
        else:
            digits = None if isinstance(low, int) else 2
            values = [round(low + (high - low) * step, digits) for step in steps]
        samples[name] = rng.sample(values, trials)
    return [
        ForestSettings(**dict(zip(samples, values)))
        for values in zip(*samples.values())
    ]


def search(
    labelled: DataFrame,
    trials: int = TRIALS,
    first_validation_year: int = FIRST_VALIDATION_YEAR,
) -> list[Trial]:
    """Run all trials on a stored training set. Return [] if the fit or validation split is empty."""
    fit_df, validation_df = _split_by_time(labelled, first_validation_year)
    candidates = sample_hyperparameters(trials)
    with forest.voter(fit_df, validation_df, FEATURES) as (
        predict_votes,
        fit_rows,
        validation_rows,
    ):
        if not fit_rows or not validation_rows:
            return []
        scores = parallel_map(
            labelled.sparkSession,
            lambda settings: _score_class_weights(
                predict_votes(settings), CLASS_WEIGHTS[:1]
            )[0],
            candidates,
            width=PARALLEL_FITS,
        )
    return [
        Trial(number, settings, fit_rows, validation_rows, score)
        for number, (settings, score) in enumerate(zip(candidates, scores), start=1)
    ]


def best(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest validation macro F1, preferring the earliest on ties."""
    return max(trials, key=lambda trial: (trial.validation_macro_f1, -trial.number))


def tune_class_weights(
    labelled: DataFrame,
    features: Sequence[str],
    first_validation_year: int = FIRST_VALIDATION_YEAR,
) -> Sequence[float] | None:
    """Tune the default forest's class weights for macro F1. Return None if either split is empty.

    Picking the best of many candidates can overfit, so weights shrink towards 1 on small samples.
    """
    fit_df, validation_df = _split_by_time(labelled, first_validation_year)
    with forest.voter(fit_df, validation_df, features) as (
        predict_votes,
        fit_rows,
        validation_rows,
    ):
        if not fit_rows or not validation_rows:
            return None
        scores = _score_class_weights(predict_votes(ForestSettings()), CLASS_WEIGHTS)
    shrinkage_exponent = validation_rows / (validation_rows + WEIGHT_SHRINKAGE_ROWS)
    return tuple(
        weight**shrinkage_exponent
        for weight in CLASS_WEIGHTS[scores.index(max(scores))]
    )


def _split_by_time(
    labelled: DataFrame, first_validation_year: int
) -> tuple[DataFrame, DataFrame]:
    train_df = labelled.filter("split = 'train'")
    cutoff_date = f"DATE '{first_validation_year}-01-01'"
    return train_df.filter(f"match_date < {cutoff_date}"), train_df.filter(
        f"match_date >= {cutoff_date}"
    )


def _score_class_weights(
    votes_df: DataFrame, candidates: Sequence[Sequence[float]]
) -> list[float]:
    """Return the macro F1 of one forest's votes for each candidate set of class weights."""
    weights = posexplode(lit([list(candidate) for candidate in candidates])).alias(
        "option", "weights"
    )
    prediction = argmax_outcome(forest.apply_class_weights("_votes", "weights"))
    label_columns = named(actual="target_label", predicted=prediction)
    predictions_df = votes_df.select("*", weights).select("option", *label_columns)
    scores = dict(
        classification_report(predictions_df, by=["option"])
        .select("option", "macro_f1")
        .collect()
    )
    return [scores[i] for i in range(len(candidates))]
