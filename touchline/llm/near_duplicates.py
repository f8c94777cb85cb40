"""Near-duplicate detection with MinHash LSH and exact Jaccard checks on full shingle sets.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   representative goes through the remaining steps.
2. Each LSH bucket becomes a star graph whose hub is its smallest id, so a document has at most one
   candidate edge per band, regardless of bucket size.
3. A member that does not match its hub may still match another member. Stars whose hubs are
   attached to the same hub therefore form a candidate cluster (the `constellation` column), which
   is verified in one task. Each text is sent to that task once, and only a spanning set of
   verified edges is returned.
4. A cluster too large for one task is split into blocks, with a few hubs replicated to all of
   them. This resolves a very large duplicate group in linear time. Members left outside the largest
   component (the core) are then compared with every block, provided they share enough shingles
   with other components for a match to be possible.

Neither the star graphs nor the block splitting lose matches; only LSH bucketing is probabilistic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from touchline.functions import named
from touchline.llm.frames import (
    Columns,
    quoted_col,
    filter_by_keys,
    map_blocks,
    clean_text_col,
    with_text_udf_columns,
)
from touchline.llm.minhash import (
    MinHashConfig,
    compute_band_keys,
    compute_shingle_sets,
    find_component_edges,
)
from touchline.operators.components import connected_components
from touchline.operators.lookup import lookup_join
from touchline.session import materialize

BLOCK_SHINGLES = 1_000_000
# Per-document overhead added to the shingle count; limits the number of short documents per block.
MEMBER_WEIGHT = 100
MAX_SHARED_HUBS = 16
EDGES_PER_BATCH = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept.
    A task compares about `block_shingles` shingles at a time, and at most twice that many.

    Null texts and texts without words never match, and long texts are not truncated. Rows that
    share an id are treated as one document, which can match on any of its texts. Rows with a null
    id never match, have a null component and are kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = docs.select(
        quoted_col(doc_id).cast("long").alias("node"),
        clean_text_col(text).alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    exact_edges = materialize(
        _assign_hubs(valid_sketches.select("node", "digest"), "digest").filter(
            "hub <> node"
        )
    )
    version_key = struct("node", "digest")
    representatives = filter_by_keys(
        valid_sketches, version_key, exact_edges.select(version_key), "anti"
    )
    members = materialize(_build_candidate_clusters(representatives))
    near_edges = _find_verified_edges(members, texts, similarity, block_shingles)
    roots = connected_components(
        exact_edges.select("hub", "node").unionByName(near_edges), "hub", "node"
    )
    return lookup_join(sketches.select("node", "n_shingles"), roots, ["node"]).select(
        *named(
            doc_id="node",
            n_shingles="n_shingles",
            component_id="coalesce(root, node)",
            kept="root IS NULL",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the input rows that `find_near_duplicate_groups` keeps, with all their columns.

    Rows that share a kept id are deduplicated by text.
    """
    key = quoted_col(doc_id).cast("long")
    groups = find_near_duplicate_groups(docs, similarity, doc_id, text).filter(
        "doc_id IS NOT NULL"
    )
    duplicates = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_keys(docs, key, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, key, repeated_ids, "semi").dropDuplicates([doc_id, text])
    )


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute the size, 128-bit digest and LSH buckets of each text's full shingle set."""

    def sketch_batch(batch: pa.Array) -> Columns:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        band_keys = compute_band_keys(
            [shingles for shingles in shingle_sets if len(shingles)], similarity
        )
        offsets = np.cumsum([0, *(sizes > 0)], dtype=np.int32) * similarity.bands
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return sizes, digests, pa.ListArray.from_arrays(offsets, band_keys.ravel())

    ddl = "n_shingles long, digest binary, buckets array<long>"
    return with_text_udf_columns(texts, "text", sketch_batch, ddl).drop("text")


def _assign_hubs(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple nodes, and add the smallest node as `hub`."""
    node_bounds = rows.groupBy(key).agg(*named(hub="min(node)", last="max(node)"))
    return lookup_join(
        rows, node_bounds.filter("hub < last").drop("last"), [key], how="inner"
    )


def _build_candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Return the members of each candidate cluster, with the weights used to size blocks."""
    bucketed = sketches.select(
        "node",
        *named(weight=f"n_shingles + {MEMBER_WEIGHT}", bucket="explode(buckets)"),
    )
    edges = materialize(_assign_hubs(bucketed, "bucket").drop("bucket").distinct())
    cluster_ids = edges.groupBy("node").agg(*named(constellation="min(hub)"))
    return (
        lookup_join(edges, cluster_ids, {"node": "hub"})
        .groupBy("constellation", "node")
        .agg(*named(weight="max(weight)"))
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return edges that connect every similar pair in a cluster, directly or transitively."""
    texts = filter_by_keys(texts, col("node"), members.select("node"), "semi")
    texts = materialize(texts.distinct())
    cluster_sizes = members.groupBy("constellation").agg(
        *named(size="count(*)", blocks=f"ceil(sum(weight) / {block_shingles})")
    )
    oversized = materialize(cluster_sizes.filter("blocks > 1"))
    is_hub = f"pmod(xxhash64(node, constellation), size) < {MAX_SHARED_HUBS}"
    is_small = f"weight * {MAX_SHARED_HUBS} <= {block_shingles}"
    hash_block = "pmod(xxhash64(node), coalesce(blocks, 1))"
    cells = f"if({is_hub} AND {is_small}, sequence(0, blocks - 1), array({hash_block}))"
    block_members = lookup_join(members, oversized, ["constellation"])
    edges = _links_in_cells(block_members, cells, texts, similarity)
    if oversized.isEmpty():
        return edges

    edges = materialize(edges)
    disconnected = _find_multi_component_clusters(
        block_members.filter("blocks > 1"), connected_components(edges, "hub", "node")
    )
    if disconnected.isEmpty():
        return edges

    candidates = disconnected.filter("in_core").union(
        _prune_candidates(disconnected, texts, similarity)
    )
    block_members = _assign_cluster_blocks(materialize(candidates), block_shingles)
    # A cell is a pair of blocks. Pair each non-core block with every block; skip core-core pairs.
    cells = """transform(
        sequence(0, if(block < outer_blocks, outer_blocks + core_blocks, outer_blocks) - 1),
        other -> shiftleft(least(block, other), 32) + greatest(block, other))"""
    return edges.union(_links_in_cells(block_members, cells, texts, similarity))


def _find_multi_component_clusters(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component clusters; `in_core` flags the highest-weight component."""
    members = materialize(
        lookup_join(members, roots, ["node"]).select(
            "constellation", "node", "weight", *named(root="coalesce(root, node)")
        )
    )
    cores = (
        members.groupBy("constellation", "root")
        .agg(*named(weight="sum(weight)"))
        .groupBy("constellation")
        .agg(*named(core="max_by(root, struct(weight, root))", components="count(*)"))
    )
    disconnected = lookup_join(
        members, cores.filter("components > 1"), ["constellation"], how="inner"
    )
    return materialize(
        disconnected.select(*members.columns, *named(in_core="root = core"))
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the non-core members that could still match a document in another component.

    The upper bound on Jaccard similarity assumes that one document contains every shingle the
    member shares with other components, and is as small as the smallest document containing any of
    them. Members whose bound is below the threshold can be dropped without losing an edge. In
    linear time, this prunes pages that only share boilerplate, as well as whole duplicate groups
    that are only loosely similar to each other.
    """
    join_keys = ["constellation", "node"]
    shared_shingles = (
        _explode_shingles(members, texts, similarity)
        .groupBy("constellation", "shingle")
        .agg(*named(crosses="min(root) < max(root)", smallest="min(size)"))
        .filter("crosses")
    )
    non_core_shingles = _explode_shingles(
        members.filter("NOT in_core"), texts, similarity
    )
    min_union_size = "size + greatest(smallest, common) - common"
    candidates = (
        lookup_join(
            non_core_shingles,
            shared_shingles,
            ["constellation", "shingle"],
            how="inner",
        )
        .groupBy(*join_keys, "version", "size")
        .agg(*named(common="count(*)", smallest="min(smallest)"))
        .filter(f"100 * common >= {similarity.percent} * ({min_union_size})")
    )
    return lookup_join(members, candidates.select(*join_keys), join_keys, how="semi")


def _explode_shingles(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return one row per shingle of each member; `version` distinguishes texts of the same node."""

    def shingle_batch(batch: pa.Array) -> Columns:
        return [
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch, similarity.shingle_words)
            ]
        ]

    shingled = with_text_udf_columns(
        members.join(texts, "node"), "text", shingle_batch, "shingles array<long>"
    )
    # Use a separate select: alongside explode, the text would be hashed once per shingle.
    shingled = shingled.select(
        "*", *named(version="xxhash64(text)", size="size(shingles)")
    )
    return shingled.select(
        *("constellation", "node", "root", "version", "size"),
        *named(shingle="explode(shingles)"),
    )


def _assign_cluster_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign block ids in clusters that have non-core members, numbering non-core blocks first."""
    block_counts = members.groupBy("constellation").agg(
        *named(
            core_blocks=f"ceil(sum(if(in_core, weight, 0)) / {block_shingles})",
            outer_blocks=f"ceil(sum(if(in_core, 0, weight)) / {block_shingles})",
        )
    )
    block_expr = """if(in_core,
        outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))"""
    candidates = lookup_join(
        members, block_counts.filter("outer_blocks > 0"), ["constellation"], how="inner"
    )
    return candidates.select("*", *named(block=block_expr))


def _links_in_cells(
    members: DataFrame, cells: str, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Shuffle each member's text to its `cells`; return edges spanning each cell's components."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = (
                batch[name].to_pylist() for name in ("constellation", "cell", "node")
            )
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            yield from zip(*keys, shingle_sets, strict=True)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = []
        for _, cell_rows in groupby(iter_shingled_rows(batches), itemgetter(0, 1)):
            _, _, nodes, shingle_sets = zip(*cell_rows, strict=True)
            edges += [
                (nodes[a], nodes[b])
                for a, b in find_component_edges(shingle_sets, similarity.percent)
            ]
            if len(edges) >= EDGES_PER_BATCH:
                yield list(zip(*edges, strict=True))
                edges = []
        if edges:
            yield list(zip(*edges, strict=True))

    cell_members = members.select(
        "constellation", "node", *named(cell=f"explode({cells})")
    )
    partitioned = (
        cell_members.join(texts, "node")
        .repartition("constellation", "cell")
        .sortWithinPartitions("constellation", "cell", "node")
    )
    return map_blocks(partitioned, find_edges, "hub long, node long")
