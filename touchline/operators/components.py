"""Connected components by alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even on long chains, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import named, rows_of
from touchline.operators.lookup import lookup_join
from touchline.session import IterationCheckpointer


def connected_components(links_df: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked `node` to `root`, the smallest node of its component.

    Root nodes, and therefore all isolated nodes, are omitted from the result.
    """
    checkpointer = IterationCheckpointer()
    edges_df = checkpointer.advance(
        links_df.filter(f"{left} <> {right}")
        .select(
            *named(high=f"greatest({left}, {right})", low=f"least({left}, {right})")
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.advance(_small_star(_large_star(edges_df)))
    return edges_df.select(*named(node="high", root="low"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(*named(node="high")).agg(*named(smallest="min(low)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), {"node": "low"})
    return joined_df.select("high", *named(low="coalesce(smallest, low)")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), {"node": "high"})
    return joined_df.select(
        *named(high="if(low = smallest, high, low)", low="smallest")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints_df = edges_df.select(
        rows_of(
            [{"node": "high", "points": "true"}, {"node": "low", "points": "false"}]
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *named(unsettled="bool_or(points) AND count(*) > 1")
    )
    return nodes_df.filter("unsettled").isEmpty()
