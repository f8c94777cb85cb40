"""Per-block operations on binned rows: build node histograms and compute tree predictions.

On large datasets the trees of a forest mostly choose the same splits, so many of their nodes cover
the same region of the feature space. A region's rows are looked up once and counted for all of its
trees together. Each tree still counts exactly the rows in its own sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, cached_property, reduce

import numpy as np

from touchline.model.binning import MAX_BINS
from touchline.model.dataset import OUTCOMES

# A split as (node ID, input column index, threshold bin).
SplitRule = tuple[int, int, int]
# A node's bounds as ((input column index, side), threshold bin) pairs. Side 0 is left.
Region = tuple[tuple[tuple[int, int], int], ...]

# Batch sizes small enough for counting to stay within the CPU cache.
_ROWS_PER_PASS = 1024
_ROWS_PER_JOINT_PASS = 16_384
# A 64-bit word packs the counts of eight trees, provided that no count overflows its byte.
_TREES_PER_WORD = 8
_ROWS_PER_SUM = 255


def get_node_regions(splits: Iterable[SplitRule], nodes: Iterable[int]) -> list[Region]:
    """Return each node's region in a canonical form that is independent of split order."""
    bounds = {1: {}}
    for node, column, bin in splits:
        for side in (0, 1):
            bounds[2 * node + side] = bounds[node] | {(column, side): bin}
    return [tuple(sorted(bounds[node].items())) for node in nodes]


class Block:
    """A block of binned rows. Row subsets are represented as bitmasks with one bit per row."""

    def __init__(self, block: int, labels: bytes, bins: bytes):
        self.number = block
        self.size = len(labels)
        self.labels = np.frombuffer(labels, np.uint8)
        self._columns = columns = np.frombuffer(bins, np.uint8).reshape(-1, self.size)
        self.width = len(OUTCOMES) * len(columns) * MAX_BINS
        self._everyone = np.packbits(np.ones(self.size, bool))
        self._side = cache(
            lambda column, side, bin: np.packbits((columns[column] > bin) == bool(side))
        )

    def histograms(
        self, region: Region, sample_masks: Sequence[np.ndarray], sample_rate: float
    ) -> np.ndarray:
        """Return the region's histogram for each sample mask.

        Each mask selects approximately `sample_rate` of the rows.
        """
        side_masks = (self._side(*column_side, bin) for column_side, bin in region)
        indices = _set_bit_indices(reduce(np.bitwise_and, side_masks, self._everyone))
        if len(sample_masks) >= _TREES_PER_WORD:
            counts = np.zeros((len(sample_masks), self.width), np.int32)
            for start in range(0, len(indices), _ROWS_PER_JOINT_PASS):
                counts += self._jointly(
                    indices[start : start + _ROWS_PER_JOINT_PASS], sample_masks
                )
            return counts
        memberships = _iter_membership(indices, sample_masks)
        if 1 + len(sample_masks) * (1 - sample_rate) < len(sample_masks) * sample_rate:
            out_of_bag = [
                self._histogram(indices.compress(~in_bag)) for in_bag in memberships
            ]
            return self._histogram(indices) - np.array(out_of_bag)
        return np.array(
            [self._histogram(indices.compress(in_bag)) for in_bag in memberships]
        )

    def shares(
        self, splits: Iterable[SplitRule], class_counts: Mapping[int, list[int]]
    ) -> np.ndarray:
        """Return the class probabilities of each row's leaf, given `class_counts` by node."""
        masks = {1: self._everyone}
        for node, column, bin in splits:
            masks[2 * node] = masks[node] & self._side(column, 0, bin)
            masks[2 * node + 1] = masks.pop(node) ^ masks[2 * node]
        # Build each row's leaf index one bit at a time, most significant bit first.
        leaf_ids = np.zeros(self.size, np.min_scalar_type(len(masks)))
        for bit in reversed(range((len(masks) - 1).bit_length())):
            masks_with_bit = (
                mask for leaf, mask in enumerate(masks.values()) if leaf >> bit & 1
            )
            leaf_ids += leaf_ids + np.unpackbits(
                reduce(np.bitwise_or, masks_with_bit), count=self.size
            )
        counts = np.array([class_counts[node] for node in masks], float)
        return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).take(
            leaf_ids, axis=0
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        """The flat histogram indices that each row contributes to, one per input column."""
        cells = np.empty((self.size, len(self._columns)), np.uint16)
        labels = self.labels.astype(np.uint16)
        for column, values in enumerate(self._columns):
            cells[:, column] = (
                labels * len(self._columns) + column
            ) * MAX_BINS + values
        return cells

    def _histogram(self, indices: np.ndarray) -> np.ndarray:
        counts = np.zeros(self.width, np.int32)
        for start in range(0, len(indices), _ROWS_PER_PASS):
            cells = self._cells.take(indices[start : start + _ROWS_PER_PASS], axis=0)
            counts += np.bincount(cells.ravel(), minlength=self.width)
        return counts

    def _jointly(
        self, indices: np.ndarray, sample_masks: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Build all trees' histograms by sorting rows by cell once and summing in-bag flags."""
        cells = self._cells.take(indices, axis=0).ravel()
        rows_by_cell = cells.argsort(kind="stable") // len(self._columns)
        cell_offsets = np.append(0, np.bincount(cells, minlength=self.width).cumsum())
        boundaries = np.sort(
            np.append(cell_offsets, np.arange(0, len(cells), _ROWS_PER_SUM))
        )
        segment_starts = boundaries[:-1][boundaries[:-1] < boundaries[1:]]

        num_words = math.ceil(len(sample_masks) / _TREES_PER_WORD)
        flags = np.zeros((num_words, len(indices), _TREES_PER_WORD), np.uint8)
        for tree, in_bag in enumerate(_iter_membership(indices, sample_masks)):
            flags[tree // _TREES_PER_WORD, :, tree % _TREES_PER_WORD] = in_bag
        sums = np.zeros((len(segment_starts) + 1, num_words), np.uint64)
        for word, packed in enumerate(flags.view(np.uint64)):
            sums[1:, word] = np.add.reduceat(packed.take(rows_by_cell), segment_starts)
        prefix_sums = (
            sums.view(np.uint8).T[: len(sample_masks)].cumsum(axis=1, dtype=np.int32)
        )
        return np.diff(
            prefix_sums.take(segment_starts.searchsorted(cell_offsets), axis=1)
        )


def _set_bit_indices(mask: np.ndarray) -> np.ndarray:
    """Return the indices of set bits, skipping the zero bytes that dominate a deep node's mask."""
    byte_indices = np.flatnonzero(mask != 0)
    bit_indices = np.flatnonzero(np.unpackbits(mask.take(byte_indices)).view(bool))
    return (byte_indices << 3).take(bit_indices >> 3) | (bit_indices & 7)


def _iter_membership(
    indices: np.ndarray, masks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield a boolean array per mask indicating which of the given rows it contains."""
    byte_indices = indices >> 3
    bits = (128 >> (indices & 7)).astype(np.uint8)
    return ((mask.take(byte_indices) & bits) != 0 for mask in masks)
