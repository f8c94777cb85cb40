"""Tests for histogram-based random forests, checked against MLlib and direct counts."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests.support import to_sorted_tuples
from touchline.model import forest, tuning
from touchline.model.binning import (
    MAX_BINS,
    MAX_ROWS_PER_BLOCK,
    compute_bin_bounds,
    binned,
    block_count,
)
from touchline.model.dataset import FEATURES
from touchline.model.forest import HISTOGRAM_ROWS_SETTING, ForestSettings
from touchline.model.histogram_trees import grow_trees
from touchline.session import materialize

BASE_FEATURES = FEATURES[:4]


def make_labelled_df(spark, num_rows: int, features=FEATURES):
    """Generate synthetic matches for 2000-2015, with labels derived from two features plus noise."""
    feature_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 20)) AS {name}" for name in features
    )
    return materialize(
        spark.range(num_rows).selectExpr(
            "string(id) AS match_id",
            "make_date(2000 + int(id % 16), 1, 1) AS match_date",
            "if(id % 16 < 14, 'train', 'test') AS split",
            *feature_exprs,
            f"int(({features[0]} + {features[3]} + pmod(hash(id), 16)) / 18) AS target_encoded",
            "array('home_win', 'draw', 'away_win')[target_encoded] AS target_label",
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return make_labelled_df(spark, 8000)


def predict_probabilities(model, df) -> np.ndarray:
    predictions = to_sorted_tuples(
        model.predict(df), "match_id", "p_home_win", "p_draw", "p_away_win"
    )
    return np.array([row[1:] for row in predictions])


@pytest.mark.parametrize(("depth", "leaf"), [(0, 1), (4, 1), (8, 120)])
def test_histogram_trees_match_mllib_without_subsampling(
    labelled, configure, depth, leaf
):
    settings = ForestSettings(
        depth, trees=2, row_share=1, feature_share=1, min_leaf_weight=leaf
    )
    expected = forest.train(labelled, BASE_FEATURES, settings)
    configure({HISTOGRAM_ROWS_SETTING: 0})
    actual = forest.train(labelled, BASE_FEATURES, settings)
    assert actual.forest.totalNumNodes == expected.forest.totalNumNodes
    assert np.allclose(
        predict_probabilities(actual, labelled),
        predict_probabilities(expected, labelled),
        rtol=0,
        atol=1e-12,
    )
    assert actual.importances() == pytest.approx(expected.importances())


def test_trees_subsample_independently_and_splits_preserve_class_counts(labelled):
    settings = ForestSettings(max_depth=3, trees=40, row_share=0.6, feature_share=0.25)
    with binned(labelled, BASE_FEATURES, 8000) as binned_rows:
        trees = grow_trees(binned_rows, settings)
        assert grow_trees(binned_rows, replace(settings, seed=7)) != trees
    with binned(labelled.repartition(7), BASE_FEATURES, 8000) as binned_rows:
        assert grow_trees(binned_rows, settings) == trees
    assert len({tuple(tree.classes) for tree in trees}) == 40
    assert {tree.splits[0].input for tree in trees} == {0, 1, 2, 3}
    for tree in trees:
        assert sum(tree.classes) == pytest.approx(0.6 * 8000, rel=0.04)
        class_counts = {1: tree.classes}
        for split in tree.splits:
            assert np.add(split.left, split.right).tolist() == class_counts[split.node]
            class_counts |= {
                2 * split.node: split.left,
                2 * split.node + 1: split.right,
            }


def test_bins_have_equal_frequency_and_isolate_frequent_values(spark):
    df = spark.range(3200).selectExpr(
        "id AS even", "least(id, 310) AS capped", "1 AS fixed"
    )
    uniform_bounds, capped_bounds, constant_bounds = compute_bin_bounds(
        df, ["even", "capped", "fixed"], 3200
    )
    assert uniform_bounds == [100 * n - 0.5 for n in range(1, MAX_BINS)]
    assert capped_bounds[-1] == 309.5 and 20 < len(capped_bounds) < MAX_BINS
    assert constant_bounds == []


@pytest.mark.parametrize("rows", [1, 10**5, 10**7, 10**10])
def test_rows_per_block_stay_within_limit(rows):
    assert rows / block_count(rows) <= MAX_ROWS_PER_BLOCK


def test_tuning_on_large_dataset_bins_once_and_trains_all_trees(spark, monkeypatch):
    fit_calls = []

    def grow_trees_spy(rows, settings):
        trees = grow_trees(rows, settings)
        fit_calls.append((id(rows), settings, len(trees)))
        return trees

    monkeypatch.setattr(forest, "grow_trees", grow_trees_spy)
    trials = tuning.search(make_labelled_df(spark, 176_000), trials=2)
    assert set(fit_calls) == {
        (fit_calls[0][0], params, params.trees)
        for params in tuning.sample_hyperparameters(2)
    }
    assert [trial.fit_rows for trial in trials] == [110_000] * 2
    assert min(trial.validation_macro_f1 for trial in trials) > 0.6
