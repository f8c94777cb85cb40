"""Discretize training data, storing each feature value as a one-byte bin index."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.model.examples import input_expressions
from touchline.session import distribute_library

# Matches the default `maxBins` of MLlib's tree models.
MAX_BINS = 32
# A task needs about 200 bytes per row in its block, regardless of the number of trees.
MAX_ROWS_PER_BLOCK = 500_000
MIN_BLOCKS = 4


@dataclass(frozen=True)
class BinnedRows:
    """Binned row `blocks` and, per feature, the inclusive upper `bounds` of all but the last bin.

    Each block has an id, a `labels` byte array and a `bins` byte array in feature-major order.
    """

    blocks: DataFrame
    bounds: list[list[float]]


@contextmanager
def binned(
    rows: DataFrame,
    features: Sequence[str],
    size: int,
    bounds: list[list[float]] | None = None,
) -> Iterator[BinnedRows]:
    """Bin all `size` labelled rows and yield cached blocks whose layout depends only on the data.

    Bin boundaries are computed from `rows` unless precomputed `bounds` are given.
    """
    distribute_library(rows.sparkSession)
    bounds = bounds or compute_bin_bounds(rows, features, size)
    feature_exprs = {
        f"input_{index}": expr for index, expr in enumerate(input_expressions(features))
    }
    blocks = (
        rows.repartition(block_count(size), "match_id")
        .sortWithinPartitions(*features, "match_id", "target_encoded")
        .select(
            *named(
                block="spark_partition_id()", label="target_encoded", **feature_exprs
            )
        )
        .mapInArrow(
            partial(_pack_block, bounds), "block bigint, labels binary, bins binary"
        )
        .persist()
    )
    try:
        blocks.count()
        yield BinnedRows(blocks, bounds)
    finally:
        blocks.unpersist()


def block_count(rows: int) -> int:
    """Return the number of blocks to use for the given row count."""
    return max(MIN_BLOCKS, math.ceil(rows / MAX_ROWS_PER_BLOCK))


def compute_bin_bounds(
    rows: DataFrame, features: Sequence[str], size: int
) -> list[list[float]]:
    """Compute the midpoints that split each feature into at most `MAX_BINS` quantile bins.

    Each value's weight is capped at one full bin, so a very frequent value leaves bins for others.
    """
    feature_exprs = input_expressions(features)
    values_df = rows.selectExpr(
        f"posexplode(array({', '.join(feature_exprs)})) AS (input, value)"
    )
    weights_df = values_df.groupBy("input", "value").agg(
        *named(weight=f"least(count(*), {math.ceil(size / MAX_BINS)})")
    )
    full_window = "OVER (PARTITION BY input)"
    running_window = "OVER (PARTITION BY input ORDER BY value)"
    quantile = f"{MAX_BINS} * (2 * sum(weight) {running_window} - weight) div (2 * sum(weight) {full_window})"
    bin_expr = f"if(count(*) {full_window} <= {MAX_BINS}, row_number() {running_window}, {quantile})"
    bin_ranges = (
        weights_df.select("input", "value", *named(bin=bin_expr))
        .groupBy("input", "bin")
        .agg(*named(low="min(value)", high="max(value)"))
    )
    bins = sorted(bin_ranges.collect())
    bounds = [[] for _ in feature_exprs]
    for lower, upper in zip(bins, bins[1:]):
        if lower.input == upper.input:
            bounds[lower.input].append((lower.high + upper.low) / 2)
    return bounds


def _pack_block(
    bounds: list[list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels, bins = [], []
    for batch in batches:
        block_ids, batch_labels, *feature_values = (
            column.to_numpy() for column in batch.columns
        )
        labels.append(batch_labels.astype(np.uint8))
        bins.append(
            np.array(list(map(np.searchsorted, bounds, feature_values)), np.uint8)
        )
    if labels:
        packed = {
            "labels": [np.hstack(labels).tobytes()],
            "bins": [np.hstack(bins).tobytes()],
        }
        yield pa.record_batch({"block": [int(block_ids[0])], **packed})
