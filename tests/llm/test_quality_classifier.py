"""Tests for quality classifier accuracy on held-out labels and correctness of its components."""

from __future__ import annotations

import zlib
from statistics import mean

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_rows, write_table
from tests.support import index_by_key, to_sorted_tuples
from touchline.llm import queries
from touchline.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    with_text_statistics,
)
from touchline.session import create_report_df


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(2, 0.0, 0), (1, 0.2, 1), (3, 1.0, 0), (2, 1.8, 2)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 0.3, 0.9], [0, 0.25, 1])


def test_distributed_fit_solves_ridge_regression_and_calibrates_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 2))
    true_probs = np.where((points**2).sum(axis=1) < 1.4, 0.9, 0.2)
    labels = (rng.random(len(points)) < true_probs).astype(int)
    rows = [*zip(points.tolist(), labels.tolist()), ([0.0, 0.0], None), (None, 1)]
    train_df = create_report_df(
        spark, rows, "statistics array<double>, label int"
    ).repartition(5)
    model = fit_quality_model(train_df, directions=32, bandwidth=1, penalty=0.5)

    features = model.features(points)
    gradient = (
        features.T @ (features @ model.weights + labels.mean() - labels)
        + 0.5 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-6)
    assert np.abs(model.probability(points) - true_probs).mean() < 0.04


def test_scores_edge_cases_with_empty_or_single_class_training_set(spark):
    stats_df = with_text_statistics(documents(spark, EDGE_CASE_TEXTS * 2))
    assert fit_quality_model(stats_df.filter("false"), label="doc_id") is None
    assert (
        to_sorted_tuples(score_quality(stats_df, None), "score", "predicted")
        == [(0.5, 1)] * 18
    )

    model = fit_quality_model(stats_df.filter("doc_id = 0"), label="doc_id")
    scored_df = score_quality(stats_df, model)
    assert (
        to_sorted_tuples(scored_df, "score", "predicted", "_work")
        == [(0, 0, "mine")] * 18
    )
    assert score_quality(stats_df.filter("false"), model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    scores = index_by_key(queries.quality_scores(spark, str(corpus)), "doc_id")
    docs = read_rows(corpus, "documents")
    labels = read_rows(corpus, "labels")
    assert set(scores) == {row["doc_id"] for row in docs}
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_labels = [row for row in labels if scores[row["doc_id"]].held_out]
    for quality in (0, 1):
        class_rows = [
            scores[row["doc_id"]]
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert mean(row.predicted == quality for row in class_rows) >= 0.8

    for row in held_out_labels:
        row["quality"] = 1 - row["quality"]
    write_table(tmp_path, "labels", labels)
    write_table(
        tmp_path, "documents", [{**row, "lang": None, "source": None} for row in docs]
    )
    rescored = index_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id")
    assert [rescored[n].score for n in scores] == pytest.approx(
        [r.score for r in scores.values()]
    )
