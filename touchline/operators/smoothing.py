"""Iterative graph smoothing: blend each node's value with its neighbours' until convergence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.operators.lookup import lookup_join
from touchline.operators.stacking import union_by_name
from touchline.session import IterationCheckpointer, materialize

STEPS_PER_CHECK = 6
MAX_CHECKS = 50


def smooth(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve `value = (1 - damping) * own + damping * neighbour_mean` for all nodes at once.

    `nodes` has `node` and `own`. `edges` has `node`, `neighbour` and `weight`; it must hold every
    edge in both directions with the same weight, no self-loops, and at least one edge per node.
    Returns `node` with `neighbour_mean` and `value`, both within `tolerance` of the exact solution.

    Each iteration is one join and one aggregation. Chebyshev acceleration roughly halves the
    iteration count. Convergence is checked using the residual, which bounds the error.
    """
    # Self-loops pass each node its own state, so an iteration reads the state only once.
    self_loops = nodes.select("node", "own", *named(neighbour="node"))
    graph = materialize(
        union_by_name([edges.select("node", "neighbour", "weight"), self_loops])
    )
    state = graph.filter("node = neighbour").select(
        "node", *named(guess="own", last_guess="own")
    )

    step_weights = _chebyshev_weights(damping)
    checkpointer = IterationCheckpointer()
    for _ in range(MAX_CHECKS):
        for weight in islice(step_weights, STEPS_PER_CHECK):
            state = _smoothing_step(graph, state, damping, weight)
        state = checkpointer.advance(state)
        residual = state.selectExpr(
            "coalesce(max(abs(value - last_guess)), 0)"
        ).first()[0]
        if residual / (1 - damping) <= tolerance:
            return state.select("node", "neighbour_mean", "value")
    raise ArithmeticError(
        f"Residual {residual} is still too large for tolerance {tolerance}"
    )


def _smoothing_step(
    graph: DataFrame, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    messages = lookup_join(
        graph, state.select("node", "guess", "last_guess"), {"node": "neighbour"}
    )
    aggregated = messages.groupBy("node").agg(
        *named(
            own="max(own)",
            neighbour_mean="sum(weight * guess) / sum(weight)",
            current="max(if(node = neighbour, guess, NULL))",
            previous="max(if(node = neighbour, last_guess, NULL))",
        )
    )
    value_expr = f"({1 - damping}D * own + {damping}D * neighbour_mean)"
    return aggregated.select(
        "node",
        "neighbour_mean",
        *named(
            value=value_expr,
            guess=f"previous + {weight}D * ({value_expr} - previous)",
            last_guess="current",
        ),
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield extrapolation weights, assuming real eigenvalues bounded by `spectral_radius`."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
