"""Shared tree model utilities: assemble feature vectors and convert votes to predictions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import first_match, named
from touchline.model.dataset import OUTCOMES, get_model_inputs

PREDICTION_COLUMNS = ("predicted", *(f"p_{label}" for label in OUTCOMES))
# A task stores two integers per row per tree: 200 MB for this many rows and 500 trees.
MAX_ROWS_PER_TASK = 50_000

# Declare the classes so that the model has all three even if one is absent from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(OUTCOMES)}}


@contextmanager
def examples(
    rows: DataFrame, features: Sequence[str], tasks: Callable[[int], int] | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield cached, labelled feature vectors and the row count. `tasks` overrides `training_tasks`.

    Each tree samples rows by their position within a partition. Partitioning and sort order
    therefore depend only on the data, which makes training deterministic on any cluster, even when
    a lost partition is recomputed. Similar rows are sorted together because they follow the same
    path through the trees.
    """
    num_rows = rows.count()
    vectors = (
        rows.repartition((tasks or training_tasks)(num_rows), "match_id")
        .sortWithinPartitions(*features, "match_id")
        .select(
            feature_vector(features).alias("_features"),
            F.expr("double(target_encoded)").alias("_label", metadata=_LABEL_METADATA),
            "target_label",
        )
        .persist()
    )
    try:
        yield vectors, num_rows
    finally:
        vectors.unpersist()


def training_tasks(rows: int) -> int:
    """Return the number of training tasks for the given row count.

    Every task adds fixed overhead per tree level, so task count and partition size grow together
    until each task holds `MAX_ROWS_PER_TASK` rows.
    """
    return max(1, math.ceil(math.sqrt(rows) / 60), math.ceil(rows / MAX_ROWS_PER_TASK))


def input_expressions(features: Sequence[str]) -> list[str]:
    """Return the `get_model_inputs` expressions cast to double.

    Nulls become 0, so callers must handle rows with null features separately.
    """
    return [f"coalesce(double({expr}), 0D)" for expr in get_model_inputs(features)]


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the `input_expressions` into a single vector column."""
    return array_to_vector(F.expr(f"array({', '.join(input_expressions(features))})"))


def with_prediction(votes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `_votes` array with the `predicted` outcome and `p_<outcome>` probabilities.

    All are null if any feature is null. Ties go to the outcome with the lowest label index.
    """
    is_complete = " AND ".join(f"{feature} IS NOT NULL" for feature in features)
    total_votes = " + ".join(f"_votes[{index}]" for index in range(len(OUTCOMES)))
    prediction_exprs = {"predicted": argmax_outcome("_votes")} | {
        f"p_{label}": f"_votes[{index}] / ({total_votes})"
        for index, label in enumerate(OUTCOMES)
    }
    masked_exprs = {
        name: f"if({is_complete}, {expr}, NULL)"
        for name, expr in prediction_exprs.items()
    }
    return votes_df.select("*", *named(**masked_exprs)).drop("_votes")


def with_null_prediction(rows: DataFrame) -> DataFrame:
    """Add the `with_prediction` columns as nulls, for use when no model is available."""
    probabilities = {f"p_{label}": "double(NULL)" for label in OUTCOMES}
    return rows.select("*", *named(predicted="string(NULL)", **probabilities))


def argmax_outcome(votes: str) -> str:
    """Return SQL for the outcome with the most votes, breaking ties by lowest label index."""
    return first_match(
        {
            label: f"{votes}[{index}] = array_max({votes})"
            for index, label in enumerate(OUTCOMES)
        }
    )


def compute_feature_importances(
    features: Sequence[str], input_gains: Sequence[float]
) -> dict[str, float]:
    """Return each feature's fraction of the total gain, highest first, or all zeros without splits.

    A derived feature's gain is divided equally among its source features.
    """
    gains = dict.fromkeys(features, 0.0)
    for source_features, gain in zip(
        get_model_inputs(features).values(), input_gains, strict=True
    ):
        for feature in source_features:
            gains[feature] += float(gain) / len(source_features)
    total = sum(gains.values()) or 1
    return {
        name: gains[name] / total
        for name in sorted(gains, key=lambda n: (-gains[n], n))
    }
