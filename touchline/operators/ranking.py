"""Ranking with ties, computed without moving all ranked rows to a single partition.

A rank depends only on how many rows, or distinct scores, precede it. Both operators therefore
count the rows per score, derive ranks from those counts, and join the ranks back to the rows. They
scan their input twice, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from touchline.functions import named, rows_of, text
from touchline.operators.history import History
from touchline.operators.lookup import lookup_join
from touchline.session import materialize


@dataclass(frozen=True)
class Rank:
    """A rank column `name` over the numeric column `by`. Dense ranks leave no gaps after ties."""

    name: str
    by: str
    lowest_first: bool = False
    dense: bool = False

    @property
    def score(self) -> str:
        """A SQL sort key that is smaller for better-ranked rows."""
        return f"double({self.by})" if self.lowest_first else f"(0D - {self.by})"


def with_ranks(
    df: DataFrame, ranks: Sequence[Rank], within: Sequence[str] = ()
) -> DataFrame:
    """Add ranks starting at 1, over all rows or per `within` group. Null scores get null ranks.

    Scores for all ranks are counted in one pass. If their cardinality is very high, `History`
    distributes the distinct scores across tasks as well.
    """
    group_keys = [*within, "_ranking"]
    scores_df = df.select(
        *within,
        rows_of(
            {
                "_ranking": text(rank.name),
                "_dense": str(rank.dense),
                "_score": rank.score,
            }
            for rank in ranks
        ),
    )
    score_counts_df = materialize(
        scores_df.filter("_score IS NOT NULL")
        .groupBy(*group_keys, "_dense", "_score")
        .agg(*named(_places="if(_dense, 1, count(*))"))
    )
    cumulative_counts_df = (
        History.of(score_counts_df, group_keys, ["_score"])
        .running(totals={"_ahead": "_places"})
        .rows
    )

    for rank in ranks:
        rank_lookup_df = cumulative_counts_df.filter(
            f"_ranking = {text(rank.name)}"
        ).select(*within, "_score", *named(**{rank.name: "int(1 + _ahead)"}))
        join_keys = {column: column for column in within} | {"_score": rank.score}
        df = lookup_join(df, rank_lookup_df, join_keys, match_nulls=True)
    return df


def filter_top_ranked(
    df: DataFrame, score_exprs: Sequence[str], places: int, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows ranked `places` or better, all ties included, and add their `rank`.

    `score_exprs` lists non-null numeric expressions sorted descending, later ones breaking ties;
    negate one to sort ascending. The rank is 1 plus the number of better-ranked rows in the group.
    """
    scores = {f"_score_{i}": expr for i, expr in enumerate(score_exprs)}
    descending_order = [desc(score) for score in scores]
    score_counts_df = df.groupBy(*within, *named(**scores)).agg(
        *named(_rows="count(*)")
    )
    if within:
        row_number = F.row_number().over(
            Window.partitionBy(*within).orderBy(*descending_order)
        )
        top_scores_df = score_counts_df.withColumn("_level", row_number).filter(
            f"_level <= {places}"
        )
    else:
        top_scores_df = score_counts_df.orderBy(*descending_order).limit(places)

    # Each collected array holds at most `places` scores, regardless of how many rows tie.
    score_arrays_df = top_scores_df.groupBy(*within).agg(
        *named(
            _podium=f"sort_array(collect_list(struct({', '.join(scores)}, _rows)), false)"
        )
    )
    preceding_count = "aggregate(slice(_podium, 1, _step), 0L, (total, better) -> total + better._rows)"
    rank_lookup_df = (
        score_arrays_df.selectExpr("*", "posexplode(_podium) AS (_step, _level)")
        .selectExpr(
            *within,
            *(f"_level.{score}" for score in scores),
            f"1 + {preceding_count} AS rank",
        )
        .filter(f"rank <= {places}")
        .withColumn("rank", F.expr("int(rank)"))
    )
    join_keys = {column: column for column in within} | scores
    return lookup_join(df, rank_lookup_df, join_keys, how="inner", match_nulls=True)
