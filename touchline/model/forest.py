"""Distributed training and inference for a three-class random forest."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions import named
from touchline.model.binning import BinnedRows, binned
from touchline.model.dataset import FEATURES, OUTCOMES
from touchline.model.examples import (
    examples,
    feature_vector,
    compute_feature_importances,
    with_prediction,
)
from touchline.model.histogram_trees import grow_trees, predict_votes
from touchline.model.mllib_trees import as_forest

HISTOGRAM_ROWS_SETTING = "spark.touchline.histogramRows"
DEFAULT_HISTOGRAM_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `row_share` is the fraction of rows sampled per tree, and `feature_share` is the fraction of
    inputs considered per split.

    Each outcome's votes are multiplied by its entry in `class_weights`. Upweighting minority
    classes improves their recall at the cost of overestimating their probability.
    """

    max_depth: int = 5
    trees: int = 200
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_weight: int = 3
    seed: int = 42
    class_weights: Sequence[float] | None = None


ForestTrainer = Callable[[ForestSettings], RandomForestClassificationModel]
VotePredictor = Callable[[ForestSettings], DataFrame]


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted forest and its ordered feature names."""

    forest: RandomForestClassificationModel
    features: tuple[str, ...]
    settings: ForestSettings

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted outcome and class probabilities (see `with_prediction`)."""
        vectors = rows.withColumn("_features", feature_vector(self.features))
        weights = lit(list(self.settings.class_weights or [1.0] * len(OUTCOMES)))
        votes_df = with_votes(vectors, self.forest).withColumn("_weights", weights)
        votes_df = votes_df.select(
            *rows.columns, *named(_votes=apply_class_weights("_votes", "_weights"))
        )
        return with_prediction(votes_df, self.features)

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances, highest first."""
        return compute_feature_importances(
            self.features, self.forest.featureImportances.toArray()
        )

    def save(self, path: str) -> None:
        """Save the forest to a new directory."""
        self.forest.save(path)

    @classmethod
    def load(
        cls, path: str, features: Sequence[str], settings: dict[str, Any]
    ) -> OutcomeModel:
        """Load a saved model from a directory."""
        forest = RandomForestClassificationModel.load(path)
        return cls(forest, tuple(features), ForestSettings(**settings))


def train(
    labelled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> OutcomeModel | None:
    """Fit a model on the 'train' split of a materialized dataset, or return None if it is empty."""
    with grower(labelled_df.filter("split = 'train'"), features) as (fit, num_rows):
        return (
            OutcomeModel(fit(settings), tuple(features), settings) if num_rows else None
        )


@contextmanager
def grower(
    rows: DataFrame, features: Sequence[str]
) -> Iterator[tuple[ForestTrainer, int]]:
    """Yield a function that fits a forest on the labelled rows, along with the row count.

    Splits minimise log loss. MLlib re-bins the data for each forest and scans every row for every
    tree and level. Above `spark.touchline.histogramRows` rows, the data is therefore binned once
    and the trees are trained by `histogram_trees`, with the same rules but its own random sampling.
    """
    num_rows = rows.count()
    if num_rows > _get_histogram_row_threshold(rows):
        with binned(rows, features, num_rows) as blocks:
            yield partial(_fit_with_histograms, blocks), num_rows
    else:
        with examples(rows, features) as (vectors, _):
            yield partial(_fit_with_mllib, vectors), num_rows


@contextmanager
def voter(
    fitted: DataFrame, judged: DataFrame, features: Sequence[str]
) -> Iterator[tuple[VotePredictor, int, int]]:
    """Yield a fit-and-predict function, along with the training and validation row counts.

    Given settings, the function fits a forest on the training set `fitted` as `grower` does, and
    returns `target_label` and `_votes` for each row of the validation set `judged`. Histogram-based
    trees score binned rows directly, which gives the same votes as MLlib at far lower cost.
    """
    num_train_rows = fitted.count()
    if num_train_rows > _get_histogram_row_threshold(fitted):
        num_val_rows = judged.count()
        with (
            binned(fitted, features, num_train_rows) as train_blocks,
            binned(judged, features, num_val_rows, train_blocks.bounds) as val_data,
        ):
            yield (
                lambda settings: predict_votes(
                    val_data, grow_trees(train_blocks, settings)
                )
            ), num_train_rows, num_val_rows
    else:
        with (
            examples(fitted, features) as (train_vectors, _),
            examples(judged, features) as (val_data, num_val_rows),
        ):
            fit = partial(_fit_with_mllib, train_vectors)
            yield (
                lambda settings: with_votes(val_data, fit(settings))
            ), num_train_rows, num_val_rows


def with_votes(
    vectors: DataFrame, forest: RandomForestClassificationModel
) -> DataFrame:
    """Add `_votes`, an array of class probabilities summed over all trees."""
    return forest.transform(vectors).withColumn(
        "_votes", vector_to_array(col("_votes"))
    )


def apply_class_weights(votes: str, weights: str) -> str:
    """Return SQL that multiplies a vote array element-wise by a class weight array."""
    return f"array({', '.join(f'{votes}[{n}] * {weights}[{n}]' for n in range(len(OUTCOMES)))})"


def _get_histogram_row_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HISTOGRAM_ROWS_SETTING, str(DEFAULT_HISTOGRAM_ROWS))
    )


def _fit_with_mllib(
    vectors: DataFrame, settings: ForestSettings
) -> RandomForestClassificationModel:
    return RandomForestClassifier(**_mllib_params(settings)).fit(vectors)


def _fit_with_histograms(
    rows: BinnedRows, settings: ForestSettings
) -> RandomForestClassificationModel:
    trees = grow_trees(rows, settings)
    return as_forest(
        rows.blocks.sparkSession, trees, rows.bounds, _mllib_params(settings)
    )


def _mllib_params(settings: ForestSettings) -> dict[str, Any]:
    return {
        "featuresCol": "_features",
        "labelCol": "_label",
        "rawPredictionCol": "_votes",
        "predictionCol": "",
        "probabilityCol": "",
        "impurity": "entropy",
        "maxDepth": settings.max_depth,
        "numTrees": settings.trees,
        "bootstrap": False,
        "subsamplingRate": float(settings.row_share),
        "featureSubsetStrategy": str(float(settings.feature_share)),
        "minInstancesPerNode": settings.min_leaf_weight,
        "seed": settings.seed,
        "cacheNodeIds": True,
    }
