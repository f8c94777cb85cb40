"""Distributed training of three-class gradient-boosted trees with log loss.

MLlib's GBT classifier is binary only. However, the three-class log loss decomposes exactly into
the loss for draw vs. non-draw plus, over non-draws, the loss for home win vs. away win. One binary
ensemble is therefore trained for each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from touchline.model.dataset import FEATURES
from touchline.model.examples import (
    examples,
    feature_vector,
    compute_feature_importances,
    training_tasks,
    with_prediction,
)
from touchline.session import get_shared_dir, parallel_map

# Maps each ensemble's positive class to the filter that selects its training rows.
_TRAINING_FILTERS = {"draw": "true", "home_win": "target_label <> 'draw'"}

# Boosting trains one tree at a time, so a task can hold far more rows than in forest training.
MAX_BOOSTING_ROWS_PER_TASK = 500_000
MAX_UNDERFILLED_TASKS = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Each ensemble has `trees` trees, and each tree takes a Newton step scaled by `learning_rate`.
    `row_share` is the fraction of rows sampled per tree, and `feature_share` is the fraction of
    features considered per split.
    """

    max_depth: int = 5
    trees: int = 200
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_weight: int = 3
    seed: int = 42


@dataclass(frozen=True)
class BoostedModel:
    """The fitted ensembles and their ordered feature names."""

    ensembles: tuple[GBTClassificationModel, ...]
    features: tuple[str, ...]
    settings: BoostingSettings

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted outcome and class probabilities (see `with_prediction`)."""
        scored_df = rows.withColumn("_features", feature_vector(self.features))
        for ensemble in self.ensembles:
            scored_df = ensemble.transform(scored_df)
        p_draw, p_home = (
            vector_to_array(col(f"_chance_{label}"))[1] for label in _TRAINING_FILTERS
        )
        probabilities = array(
            (1 - p_draw) * p_home, p_draw, (1 - p_draw) * (1 - p_home)
        )
        votes_df = scored_df.select(*rows.columns, probabilities.alias("_votes"))
        return with_prediction(votes_df, self.features)

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances averaged over the ensembles, highest first."""
        gains = sum(
            ensemble.featureImportances.toArray() for ensemble in self.ensembles
        )
        return compute_feature_importances(self.features, gains)

    def save(self, path: str) -> None:
        """Save the ensembles to a new directory."""
        for label, ensemble in zip(_TRAINING_FILTERS, self.ensembles, strict=True):
            ensemble.save(f"{path}/{label}")

    @classmethod
    def load(
        cls, path: str, features: Sequence[str], settings: dict[str, Any]
    ) -> BoostedModel:
        """Load a saved model from a directory."""
        ensembles = (
            GBTClassificationModel.load(f"{path}/{label}")
            for label in _TRAINING_FILTERS
        )
        return cls(tuple(ensembles), tuple(features), BoostingSettings(**settings))


def train(
    labelled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedModel | None:
    """Fit a model on the 'train' split of a materialized dataset, or return None if it is empty."""
    spark = labelled_df.sparkSession
    # Boosting truncates its lineage every few iterations, but only with a checkpoint directory set.
    checkpoint_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    with examples(labelled_df.filter("split = 'train'"), features, boosting_tasks) as (
        vectors,
        num_rows,
    ):
        if not num_rows:
            return None
        ensembles = parallel_map(
            spark,
            lambda label: _fit_gbt_classifier(vectors, label, settings),
            _TRAINING_FILTERS,
        )
    return BoostedModel(tuple(ensembles), tuple(features), settings)


def boosting_tasks(rows: int) -> int:
    """Return the number of boosting tasks for the given row count.

    Every task reports to the driver twice per tree level, thousands of times in total. Beyond
    `MAX_UNDERFILLED_TASKS`, tasks are therefore added only when the existing ones are full.
    """
    min_tasks = min(training_tasks(rows), MAX_UNDERFILLED_TASKS)
    return max(min_tasks, math.ceil(rows / MAX_BOOSTING_ROWS_PER_TASK))


def _fit_gbt_classifier(
    vectors: DataFrame, label: str, settings: BoostingSettings
) -> GBTClassificationModel:
    classifier = GBTClassifier(
        featuresCol="_features",
        labelCol="_is_outcome",
        predictionCol="",
        lossType="logistic",
        maxDepth=settings.max_depth,
        maxIter=settings.trees,
        # MLlib doubles both the margin and the loss, so its step is two Newton steps at p = 0.5.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_weight,
        seed=settings.seed,
    )
    classifier.setRawPredictionCol("").setProbabilityCol(f"_chance_{label}")
    is_outcome = (col("target_label") == label).cast("double")
    return classifier.fit(
        vectors.filter(_TRAINING_FILTERS[label]).withColumn("_is_outcome", is_outcome)
    )
