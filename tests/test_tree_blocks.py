"""Test that sharing block computations across trees leaves their histograms and votes unchanged."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_histogram_trees import BASE_FEATURES, make_labelled_df
from touchline.model import forest, histogram_trees, tuning
from touchline.model.binning import MAX_BINS
from touchline.model.blocks import Block, get_node_regions
from touchline.model.examples import feature_vector
from touchline.model.forest import HISTOGRAM_ROWS_SETTING, ForestSettings

SIZE = 70_003


@pytest.fixture(scope="module")
def rows():
    """Generate labels and three binned features. The last is constant to force large bin counts."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, [[MAX_BINS], [MAX_BINS], [1]], (3, SIZE)).astype(np.uint8)
    labels = rng.integers(0, 3, SIZE).astype(np.uint8)
    return labels, bins, Block(0, labels.tobytes(), bins.tobytes())


@pytest.mark.parametrize(
    ("trees", "share"), [(1, 0.8), (3, 0.6), (3, 0.9), (8, 1), (21, 0.7)]
)
def test_tree_histograms_count_exactly_the_sampled_rows(rows, trees, share):
    labels, bins, block = rows
    sample_masks = np.random.default_rng(2).random((trees, SIZE)) < share
    node_masks = {1: True, 5: (bins[0] <= 25) & (bins[1] > 3), 7: False}
    regions = get_node_regions([(1, 0, 25), (2, 1, 3), (3, 2, 0)], node_masks)
    for region, node_mask in zip(regions, node_masks.values()):
        histograms = block.histograms(
            region, list(map(np.packbits, sample_masks)), share
        )
        for counts, row_mask in zip(histograms, sample_masks & node_mask, strict=True):
            expected = np.zeros((3, 3, MAX_BINS), int)
            np.add.at(
                expected,
                (labels[row_mask], np.arange(3)[:, None], bins[:, row_mask]),
                1,
            )
            assert counts.tolist() == expected.ravel().tolist()


def test_region_shared_by_multiple_trees_is_scanned_once(rows, monkeypatch):
    block, calls = rows[2], []
    split_paths = [[(1, 0, 9), (2, 1, 20)], [(1, 1, 20), (2, 0, 9)]]
    frontiers = {
        tree: histogram_trees._Frontier(split_paths[tree % 2], [4])
        for tree in range(40)
    }
    single_tree_counts = histogram_trees._compute_block_histograms(
        block, {7: frontiers[7]}, ForestSettings()
    )
    original_histograms = block.histograms
    monkeypatch.setattr(
        block, "histograms", lambda *args: calls.append(1) or original_histograms(*args)
    )
    all_tree_counts = histogram_trees._compute_block_histograms(
        block, frontiers, ForestSettings()
    )
    assert len(calls) == 1 and len(all_tree_counts) == 40
    assert (
        all_tree_counts[7].tolist()
        == single_tree_counts[7].tolist()
        != all_tree_counts[8].tolist()
    )


@pytest.mark.parametrize("depth", [0, 12])
def test_votes_on_binned_rows_match_fitted_model(spark, configure, depth):
    configure({HISTOGRAM_ROWS_SETTING: 0})
    labelled_df = make_labelled_df(spark, 4000)
    settings = ForestSettings(depth, 3, min_leaf_weight=1)
    # Include values exactly on bin boundaries and outside the training range.
    shifted_features = {name: labelled_df[name] * 1.5 - 3 for name in BASE_FEATURES}
    train_df = labelled_df.filter("split = 'train'")
    eval_df = labelled_df.withColumns(shifted_features)
    with forest.voter(train_df, eval_df, BASE_FEATURES) as (vote, *row_counts):
        actual = vote(settings).collect()
    model = forest.train(labelled_df, BASE_FEATURES, settings)
    features_df = eval_df.withColumn("_features", feature_vector(BASE_FEATURES))
    expected = (
        forest.with_votes(features_df, model.forest)
        .select("target_label", "_votes")
        .collect()
    )
    assert row_counts == [3500, 4000] and sorted(actual) == sorted(expected)


def test_hyperparameter_search_bypasses_mllib_for_large_datasets(
    spark, configure, monkeypatch
):
    configure({HISTOGRAM_ROWS_SETTING: 0})
    monkeypatch.setattr(forest, "as_forest", None)
    labelled_df = make_labelled_df(spark, 4000)
    (trial,) = tuning.search(labelled_df, trials=1)
    assert (trial.fit_rows, trial.validation_rows) == (2500, 1000)
    assert trial.validation_macro_f1 > 1 / 3
    assert tuning.search(labelled_df.filter("year(match_date) < 2010")) == []
