"""Shingle sets, one-permutation MinHash signatures, and exact Jaccard comparison.

Signatures follow Li, Owen and Zhang, "One Permutation Hashing" (2012). Empty bins are filled as
in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.text import GOLDEN_RATIO_64, Utf8Block, mix64, ngram_hashes


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    shingle_words: words per shingle. Words are split on ASCII whitespace, and A-Z is lowercased.
    percent: minimum Jaccard similarity for two shingle sets to be linked.
    bands, rows: LSH bands and rows per band. Sets of similarity s share no bucket with probability
        (1 - s^rows)^bands: by default 2 in a million at 75%, and 5 in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and percent must be from 1 to 100"
            )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than `shingle_size` words produces a single shingle.
    """
    words = Utf8Block(pc.ascii_lower(texts)).words()
    # Zero-pad after each text so that short texts still form a complete shingle.
    pad_width = shingle_size - 1
    padded = np.zeros(len(words.hashes) + pad_width * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + pad_width * words.owners] = words.hashes
    shingles = ngram_hashes(padded, shingle_size)
    starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
    counts = np.maximum(words.counts - pad_width, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n])
        for start, n in zip(starts, counts, strict=True)
    )
    return [hashes[_first_occurrence_mask(hashes)] for hashes in sorted_shingles]


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum hash in each of `bins` equal hash ranges for a sorted, non-empty set.

    Each empty bin copies the first non-empty bin in its own random probe order, which is the same
    for all sets.
    """
    bin_ids = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(
        np.intp
    )
    is_bin_min = _first_occurrence_mask(bin_ids)
    filled_bins = bin_ids[is_bin_min]
    min_hashes = np.zeros(bins, np.uint64)
    min_hashes[filled_bins] = shingles[is_bin_min]
    return min_hashes[_densification_probe_order(bins)[filled_bins].min(axis=0) % bins]


def compute_band_keys(
    shingle_sets: Sequence[np.ndarray], config: MinHashConfig
) -> np.ndarray:
    """Return the LSH bucket key of each set in each band. Sets must be non-empty."""
    bands, rows = config.bands, config.rows
    signatures = np.array(
        [compute_signature(shingles, bands * rows) for shingles in shingle_sets],
        np.uint64,
    )
    keys = np.arange(bands, dtype=np.uint64)
    # Each band uses strided bins rather than adjacent ones.
    for row in signatures.reshape(len(shingle_sets), rows, bands).transpose(1, 0, 2):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def find_component_edges(
    shingle_sets: Sequence[np.ndarray], min_jaccard_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield connected components under exact Jaccard similarity as (root, member) index pairs.

    Each frontier set is compared with all unvisited sets, and its matches join the frontier.
    A group of duplicates therefore takes one pass instead of one comparison per pair.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_ids = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array([len(ids) for ids in shared_ids])
    unvisited = (n_shared > 0) & (100 * n_shared >= min_jaccard_percent * sizes)
    in_current, candidates = np.zeros(len(doc_freqs), bool), None
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and (n_unvisited := np.count_nonzero(unvisited)):
            if candidates is None or n_unvisited < 0.8 * len(candidates):
                candidates = np.flatnonzero(unvisited)
                candidate_shingles = np.concatenate(
                    [shared_ids[index] for index in candidates]
                )
                starts = np.cumsum(n_shared[candidates]) - n_shared[candidates]
            current = frontier.pop()
            in_current[shared_ids[current]] = True
            overlaps = np.add.reduceat(
                in_current.take(candidate_shingles), starts, dtype=np.int64
            )
            in_current[shared_ids[current]] = False
            is_similar = 100 * overlaps >= min_jaccard_percent * (
                sizes[current] + sizes[candidates] - overlaps
            )
            neighbours = candidates[is_similar & unvisited[candidates]].tolist()
            unvisited[neighbours] = False
            frontier += neighbours
            yield from ((root, neighbour) for neighbour in neighbours)


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


@cache
def _densification_probe_order(bins: int) -> np.ndarray:
    """Return a matrix with `probe_rank * bins + source_bin` at [source_bin, target_bin].

    Every bin probes itself first, at rank 0.
    """
    random_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(bins, bins)
    np.fill_diagonal(random_keys, 0)
    probe_ranks = random_keys.argsort(axis=0).argsort(axis=0)
    return (probe_ranks * bins + np.arange(bins)[:, None]).astype(
        np.min_scalar_type(bins * bins)
    )
