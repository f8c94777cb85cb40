"""Build scorecards with aggregate metrics, derived columns, classifications and ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.functions import first_match, named
from touchline.operators.ranking import Rank, with_ranks
from touchline.session import materialize


def weighted_score(weights: Mapping[str, float]) -> str:
    """Return SQL for a weighted sum of columns, rounded to two decimals; null if any is null."""
    terms = " + ".join(f"{weight}D * {column}" for column, weight in weights.items())
    return f"round({terms}, 2)"


def classify_score(
    score: str, lower_bounds: Mapping[str, float], otherwise: str
) -> str:
    """Return SQL for the first label whose lower bound is met. List the highest bound first."""
    conditions = {
        label: f"{score} >= {bound}D" for label, bound in lower_bounds.items()
    }
    return first_match(conditions, otherwise)


def build_scorecard(
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    derived: Mapping[str, str],
    leader_flags: Mapping[str, Rank],
) -> DataFrame:
    """Return one row per key with its measures, derived metrics and global ranks.

    `measures` are aggregates over `events`. `derived` holds ratios, weighted scores and classes;
    each may reference the measures and earlier derived columns. `leader_flags` maps the name of a
    'Yes'/'No' column to a rank. That column flags first place and follows the rank in the output.
    """
    metrics = (
        events.groupBy(*keys).agg(*named(**measures)).select("*", *named(**derived))
    )
    rank_exprs: dict[str, str] = {}
    for flag_column, rank in leader_flags.items():
        rank_exprs[rank.name] = rank.name
        rank_exprs[flag_column] = f"if({rank.name} = 1, 'Yes', 'No')"
    ranked = with_ranks(materialize(metrics), list(leader_flags.values()))
    return ranked.select(*metrics.columns, *named(**rank_exprs))
