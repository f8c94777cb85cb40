"""Distributed training of randomized trees, grown level by level from histograms.

A node's histogram counts its rows by class, feature and bin. At each level, every block computes
partial histograms, which are shuffled by tree; only the selected splits reach the driver. Only the
smaller of two siblings is counted, since the other is derived by subtraction from their parent.

The root is node 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.model.binning import MAX_BINS, BinnedRows
from touchline.model.blocks import Block, SplitRule, get_node_regions
from touchline.model.dataset import OUTCOMES
from touchline.session import IterationCheckpointer

if TYPE_CHECKING:
    from touchline.model.forest import ForestSettings

# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-12
# A split selection task uses about 12 kB per node.
NODES_PER_TASK = 4096
# A histogram task uses about 6 kB per node, plus one bit per row per tree.
MAX_NODES_PER_BATCH = 16_384
MAX_TREES_PER_BATCH = 512
_ROW_DRAW, _INPUT_DRAW = range(2)

_CLASS_COUNTS_TYPE = pa.list_(pa.int64())
_SPLIT_TYPE = pa.struct(
    dict.fromkeys(("node", "input", "bin"), pa.int32())
    | {"gain": pa.float64(), "left": _CLASS_COUNTS_TYPE, "right": _CLASS_COUNTS_TYPE}
)
_HISTOGRAM_SCHEMA = pa.schema(
    {"tree": pa.int32(), "of_parents": pa.bool_(), "histograms": pa.binary()}
)
_LEVEL_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "classes": _CLASS_COUNTS_TYPE,
        "splits": pa.list_(_SPLIT_TYPE),
        "histograms": pa.binary(),
    }
)
_VOTES_SCHEMA = pa.schema(
    {"target_label": pa.string(), "_votes": pa.list_(pa.float64())}
)


class Split(NamedTuple):
    """A node split with class counts per child. Rows go left if feature `input` is at most `bin`."""

    node: int
    input: int
    bin: int
    gain: float
    left: list[int]
    right: list[int]


@dataclass
class Tree:
    """The class counts of a tree's sampled rows, and its splits with parents before children."""

    classes: list[int] = field(default_factory=list)
    splits: list[Split] = field(default_factory=list)

    def pruned(self) -> tuple[dict[int, Split], dict[int, list[int]]]:
        """Return splits and class counts by node, merging same-class sibling leaves as MLlib does."""
        retained_splits = {}
        class_counts = {1: self.classes}
        for split in reversed(self.splits):
            left, right = 2 * split.node, 2 * split.node + 1
            if (
                left in retained_splits
                or right in retained_splits
                or majority_class(split.left) != majority_class(split.right)
            ):
                retained_splits[split.node], class_counts[left], class_counts[right] = (
                    split,
                    split.left,
                    split.right,
                )
        return retained_splits, class_counts


class _Frontier(NamedTuple):
    """A tree's (node, feature, bin) split rules so far, and the `nodes` that need histograms next."""

    cuts: list[SplitRule]
    nodes: list[int]


def grow_trees(binned_rows: BinnedRows, settings: ForestSettings) -> list[Tree]:
    """Train the trees of a forest, selecting splits that minimise log loss."""
    trees = [Tree() for _ in range(settings.trees)]
    checkpointer = IterationCheckpointer()
    level_df = None
    frontiers = {tree_id: _Frontier([], [1]) for tree_id in range(settings.trees)}
    for depth in range(max(settings.max_depth, 1)):
        compute_histograms = partial(_compute_partition_histograms, frontiers, settings)
        histograms_df = binned_rows.blocks.mapInArrow(
            compute_histograms, from_arrow_schema(_HISTOGRAM_SCHEMA)
        )
        if level_df is not None:
            histograms_df = histograms_df.union(
                level_df.selectExpr("tree", "true", "histograms")
            )
        num_partitions = math.ceil(
            sum(2 * len(nodes) for _, nodes in frontiers.values()) / NODES_PER_TASK
        )
        select_splits = partial(_select_level_splits, frontiers, settings, depth)
        level_df = checkpointer.advance(
            histograms_df.repartition(num_partitions, "tree").mapInArrow(
                select_splits, from_arrow_schema(_LEVEL_SCHEMA)
            )
        )
        frontiers = {}
        for row in level_df.drop("histograms").toArrow().to_pylist():
            tree, splits = trees[row["tree"]], [
                Split(**split) for split in row["splits"]
            ]
            tree.classes = tree.classes or row["classes"]
            tree.splits += splits
            if smaller_children := [
                2 * split.node + (sum(split.right) < sum(split.left))
                for split in splits
            ]:
                frontiers[row["tree"]] = _Frontier(
                    [split[:3] for split in tree.splits], smaller_children
                )
        if not frontiers:
            break
    return trees


def predict_votes(binned_rows: BinnedRows, trees: Sequence[Tree]) -> DataFrame:
    """Return each row's `target_label` and `_votes`, its leaf class probabilities summed over trees.

    The rows must use the same bins that the trees were trained on.
    """
    outlines = []
    for splits, class_counts in map(Tree.pruned, trees):
        leaves = {
            node: counts for node, counts in class_counts.items() if node not in splits
        }
        outlines.append((sorted(split[:3] for split in splits.values()), leaves))
    return binned_rows.blocks.mapInArrow(
        partial(_predict_partition_votes, outlines), from_arrow_schema(_VOTES_SCHEMA)
    )


def majority_class(class_counts: list[int]) -> int:
    """Return the most frequent class, breaking ties by lowest index."""
    return class_counts.index(max(class_counts))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(**row) for batch in batches for row in batch.to_pylist())


def _predict_partition_votes(
    outlines: list[tuple[list[SplitRule], dict[int, list[int]]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        votes = np.zeros((block.size, len(OUTCOMES)))
        for split_rules, leaves in outlines:
            votes += block.shares(split_rules, leaves)
        offsets = np.arange(0, votes.size + 1, len(OUTCOMES), np.int32)
        vote_lists = pa.ListArray.from_arrays(offsets, votes.ravel())
        labels = pa.array(list(OUTCOMES)).take(block.labels)
        yield pa.record_batch([labels, vote_lists], schema=_VOTES_SCHEMA)


def _compute_partition_histograms(
    frontiers: dict[int, _Frontier],
    settings: ForestSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tree_frontiers = list(frontiers.items())
    num_nodes = sum(len(nodes) for _, nodes in frontiers.values())
    num_groups = math.ceil(
        max(len(tree_frontiers) / MAX_TREES_PER_BATCH, num_nodes / MAX_NODES_PER_BATCH)
    )
    for block in _iter_blocks(batches):
        for group in range(num_groups):
            for tree_id, counts in _compute_block_histograms(
                block, dict(tree_frontiers[group::num_groups]), settings
            ).items():
                yield pa.record_batch(
                    [[tree_id], [False], [counts.tobytes()]], schema=_HISTOGRAM_SCHEMA
                )


def _compute_block_histograms(
    block: Block, frontiers: dict[int, _Frontier], settings: ForestSettings
) -> dict[int, np.ndarray]:
    """Compute the histograms of each tree's frontier nodes over that tree's sampled rows."""
    sample_masks = {}
    counts = {}
    nodes_by_region = defaultdict(list)
    for tree_id, frontier in frontiers.items():
        bit_generator = _make_rng(
            settings, _ROW_DRAW, tree_id, block.number
        ).bit_generator
        random_values = bit_generator.random_raw(block.size // 4 + 1).view(np.uint16)[
            : block.size
        ]
        sample_masks[tree_id] = np.packbits(
            random_values < math.ceil(settings.row_share * 2**16)
        )
        counts[tree_id] = np.empty((len(frontier.nodes), block.width), np.int32)
        for node_idx, region in enumerate(get_node_regions(*frontier)):
            nodes_by_region[region].append((tree_id, node_idx))
    for region, nodes in sorted(nodes_by_region.items()):
        histograms = block.histograms(
            region, [sample_masks[tree_id] for tree_id, _ in nodes], settings.row_share
        )
        for (tree_id, node_idx), histogram in zip(nodes, histograms):
            counts[tree_id][node_idx] = histogram
    return counts


def _select_level_splits(
    frontiers: dict[int, _Frontier],
    settings: ForestSettings,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each tree's partial histograms and yield its new splits with their nodes' histograms."""
    total_counts = defaultdict(np.int64)
    parent_counts = {}
    for batch in batches:
        for tree_id, is_parent, counts in zip(*batch.columns):
            if is_parent.as_py():
                parent_counts[tree_id.as_py()] = np.frombuffer(counts.as_py(), np.int64)
            else:
                total_counts[tree_id.as_py()] += np.frombuffer(
                    counts.as_buffer(), np.int32
                ).astype(np.int64)
    for tree_id, counts in total_counts.items():
        nodes = frontiers[tree_id].nodes
        if depth:
            nodes = [*nodes, *(node ^ 1 for node in nodes)]
            counts = np.concatenate([counts, parent_counts[tree_id] - counts])
        histograms = counts.reshape(len(nodes), len(OUTCOMES), -1, MAX_BINS)
        rng = _make_rng(settings, _INPUT_DRAW, tree_id, depth)
        splits = (
            _find_best_splits(nodes, histograms, settings, rng)
            if settings.max_depth
            else {}
        )
        next_parent_histograms = (
            histograms[list(splits)].tobytes()
            if depth + 1 < settings.max_depth
            else b""
        )
        class_counts = histograms[:, :, 0].sum(axis=(0, 2))
        yield pa.record_batch(
            [
                [tree_id],
                [class_counts],
                [list(splits.values())],
                [next_parent_histograms],
            ],
            schema=_LEVEL_SCHEMA,
        )


def _find_best_splits(
    nodes: list[int],
    histograms: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> dict[int, Split]:
    """Return each node's best split if its gain exceeds `MIN_GAIN`, keyed by index in `nodes`."""
    left = histograms.cumsum(axis=3)
    total = left[:, :, :1, -1:]
    right = total - left
    gains = (
        _entropy_loss(total) - _entropy_loss(left) - _entropy_loss(right)
    ) / np.maximum(total.sum(axis=1), 1)
    gains[
        np.minimum(left.sum(axis=1), right.sum(axis=1)) < settings.min_leaf_weight
    ] = 0
    num_features = histograms.shape[2]
    excluded_mask = np.arange(num_features) >= math.ceil(
        settings.feature_share * num_features
    )
    gains[rng.permuted(np.tile(excluded_mask, (len(nodes), 1)), axis=1)] = 0

    splits = {}
    for node_idx, flat_idx in enumerate(
        gains.reshape(len(nodes), -1).argmax(axis=1).tolist()
    ):
        feature_idx, bin_idx = divmod(flat_idx, MAX_BINS)
        if (gain := float(gains[node_idx, feature_idx, bin_idx])) > MIN_GAIN:
            child_counts = (
                side[node_idx, :, feature_idx, bin_idx].tolist()
                for side in (left, right)
            )
            splits[node_idx] = Split(
                nodes[node_idx], feature_idx, bin_idx, gain, *child_counts
            )
    return splits


def _entropy_loss(class_counts: np.ndarray) -> np.ndarray:
    """Return the total log loss, in bits, of predicting the class proportions along axis 1."""
    row_counts = class_counts.sum(axis=1)
    class_terms = class_counts * np.log2(np.maximum(class_counts, 1))
    return row_counts * np.log2(np.maximum(row_counts, 1)) - class_terms.sum(axis=1)


def _make_rng(settings: ForestSettings, *seed_parts: int) -> np.random.Generator:
    """Create a random generator that is deterministic across executors and task retries."""
    return np.random.default_rng([*seed_parts, settings.seed % 2**64])
