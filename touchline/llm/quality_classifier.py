"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines",
2007) approximate the Gaussian kernel with a fixed-size linear model. Its normal equations are sums
over rows, so each partition emits one matrix and all labelled rows are used. Isotonic regression
on the exact leave-one-out scores then maps the ridge score to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, spark_partition_id

from touchline.functions import named
from touchline.llm.frames import Columns, quoted_col, with_text_udf_columns
from touchline.llm.text import Utf8Block
from touchline.session import materialize, distribute_library

CALIBRATION_BINS = 1024
MATMUL_BATCH_ROWS = 2048
# Per-partition matrices are pre-aggregated into this many groups so no single task sums them all.
SUM_GROUPS = 64

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map that approximates a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    directions: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.directions
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge model with the base rate as its intercept, plus an isotonic calibration curve."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        ridge_scores = self.base_rate + self.features(statistics) @ self.weights
        return np.interp(ridge_scores, self.knots, self.probabilities)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `statistics` array of length, character and repetition features of the full text.

    A null text is treated as empty and produces all zeros.
    """
    return with_text_udf_columns(
        docs, text, _compute_text_statistics, "statistics array<double>"
    )


def fit_quality_model(
    df: DataFrame,
    label: str = "label",
    directions: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model on all rows with `statistics` and a 0/1 label, or return None if there are none.

    Each of the `directions` produces a sine and a cosine feature. `bandwidth` is the kernel width
    in standard deviations of the statistics. Rows are not deduplicated.
    """
    distribute_library(df.sparkSession)
    labelled = df.select("statistics", quoted_col(label).cast("double").alias("label"))
    labelled = materialize(
        labelled.filter("label IN (0, 1) AND statistics IS NOT NULL")
    )
    if labelled.isEmpty():
        return None
    moments = Summarizer.metrics("mean", "std").summary(
        array_to_vector(col("statistics"))
    )
    base_rate, (mean, std) = labelled.agg(avg("label"), moments).first()
    scale = bandwidth * np.where(std.toArray() > 1e-9, std.toArray(), 1)
    projection = np.random.default_rng(seed).standard_normal((len(scale), directions))
    feature_map = FourierFeatures(mean.toArray(), projection / scale[:, None])

    equations = _compute_normal_equations(labelled, feature_map, base_rate)
    # Avoid LU decomposition, which can deadlock in OpenBLAS once the process has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues + penalty)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            residual = (labels - base_rate - features @ weights) / (1 - leverage)
            yield pa.record_batch({"ridge": labels - residual, "label": labels})

    curve = _fit_calibration_curve(
        labelled.mapInArrow(score_leave_one_out, "ridge double, label double")
    )
    return QualityModel(feature_map, base_rate, weights, *curve)


def score_quality(
    df: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    `df` must have the `statistics` column from `with_text_statistics`. Null, empty and very long
    texts are all scored, and identical texts get the same score. If `model` is None, every score
    is 0.5. All rows are returned, including duplicates, and existing `score` and `predicted`
    columns are overwritten.
    """
    distribute_library(df.sparkSession)

    def predict_probability(statistics: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_matrix(statistics), 1 + len(statistics) // MATMUL_BATCH_ROWS
        )
        return pa.array(
            np.concatenate([model.probability(chunk) for chunk in chunks]).round(9)
        )

    score = (
        arrow_udf(predict_probability, "double")("statistics") if model else lit(0.5)
    )
    scored = df.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve using the pool adjacent violators algorithm.

    `bins` holds (row count, score sum, label sum) tuples in ascending score order. Returns the mean
    score and mean label of each pool, both monotonically increasing.
    """
    pools: list[np.ndarray] = []
    for totals in bins:
        pool = np.array(totals, float)
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    row_counts, score_sums, label_sums = np.array(pools).T
    return score_sums / row_counts, label_sums / row_counts


def _compute_text_statistics(texts: pa.Array) -> Columns:
    block = Utf8Block(texts)
    byte_counts = block.byte_counts()
    words = block.words()
    lines = block.lines()
    n_bytes = byte_counts.sum(axis=1)
    n_words = np.maximum(words.counts, 1)
    byte_freqs = byte_counts / np.maximum(n_bytes, 1)[:, None]
    starts, ends = block.word_spans
    matrix = np.column_stack(
        [
            np.log1p(n_bytes),
            np.log1p(words.counts),
            np.log1p(n_bytes / n_words),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            *(
                np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
                for byte_class in _BYTE_CLASSES
            ),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            words.totals(ends - starts <= 3) / n_words,
            words.repeats() / n_words,
            words.ngrams(3).repeats() / n_words,
            lines.repeats() / np.maximum(lines.counts, 1),
        ]
    )
    return [pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])]


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), MATMUL_BATCH_ROWS):
            chunk = batch.slice(start, MATMUL_BATCH_ROWS)
            yield feature_map(_to_matrix(chunk["statistics"])), chunk[
                "label"
            ].to_numpy()


def _compute_normal_equations(
    df: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for feature matrix Z and centred labels y."""
    n_features = 2 * feature_map.directions.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for features, labels in _iter_feature_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, labels - base_rate])
        yield pa.record_batch({"sums": [sums.ravel()]})

    total = (
        df.mapInArrow(sum_partition, "sums array<double>")
        .select(
            array_to_vector(col("sums")).alias("sums"),
            spark_partition_id().alias("part"),
        )
        .groupBy(col("part") % SUM_GROUPS)
        .agg(Summarizer.sum(col("sums")).alias("sums"))
        .agg(Summarizer.sum(col("sums")))
    )
    return total.first()[0].toArray().reshape(n_features, n_features + 1)


def _fit_calibration_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic curve on all rows, aggregated into fixed-width ridge score bins."""
    bins = scored.groupBy(
        *named(bin=f"width_bucket(ridge, -0.5, 1.5, {CALIBRATION_BINS})")
    ).agg(count("*"), F.sum("ridge"), F.sum("label"))
    return fit_isotonic_curve([row[1:] for row in sorted(bins.collect())])
