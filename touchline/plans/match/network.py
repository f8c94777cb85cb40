"""Graph analytics on match data: team strength ratings and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from touchline.functions import named
from touchline.operators.components import connected_components
from touchline.operators.lookup import lookup_join
from touchline.operators.smoothing import smooth
from touchline.plans.match.perspectives import team_matches
from touchline.session import materialize

OPPONENT_WEIGHT = 0.5
STRENGTH_TOLERANCE = 1e-9


def strength_rating(
    matches: DataFrame,
    opponent_weight: float = OPPONENT_WEIGHT,
    tolerance: float = STRENGTH_TOLERANCE,
) -> DataFrame:
    """Rate each team from 0 to 1 based on its results and the strength of its opponents.

    `strength` blends `result_share`, which counts a draw as half a win, with the mean opponent
    strength across the team's matches. All ratings are solved simultaneously.
    """
    pairings = materialize(
        team_matches(matches)
        .groupBy("team", "opponent")
        .agg(
            *named(
                weight="count(*)",
                score="count_if(result = 'W') + count_if(result = 'D') / 2",
            )
        )
    )
    # Assign node ids once so the iterative joins use numeric keys instead of team names.
    teams = materialize(
        pairings.groupBy("team")
        .agg(*named(match_count="sum(weight)", own="sum(score) / sum(weight)"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = lookup_join(pairings, teams.select("team", "node"), ["team"])
    edges = lookup_join(
        edges, teams.selectExpr("team", "node AS neighbour"), {"team": "opponent"}
    )
    ratings = smooth(teams, edges, opponent_weight, tolerance)
    return teams.join(ratings, "node").selectExpr(
        "team",
        "match_count",
        "own AS result_share",
        "neighbour_mean AS opponent_strength",
        "value AS strength",
    )


def identity_groups(matches: DataFrame) -> DataFrame:
    """Group team ids that are linked by a shared name, directly or transitively.

    This links renamed and successor teams. `group_id` is the smallest team id in the group.
    """
    aliases = materialize(
        team_matches(matches)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id", "team")
        .agg(*named(sides="count(*)"))
    )
    # Link each id to the smallest id with the same name to avoid generating all pairs.
    anchors = aliases.groupBy("team").agg(*named(anchor_id="min(team_id)"))
    roots = connected_components(
        lookup_join(aliases, anchors, ["team"]), "team_id", "anchor_id"
    )

    id_stats = aliases.groupBy("team_id").agg(
        *named(name_count="count(*)", sides="sum(sides)")
    )
    members = id_stats.join(
        roots.withColumnRenamed("node", "team_id"), "team_id", "left"
    ).select(
        "team_id", "name_count", "sides", *named(group_id="coalesce(root, team_id)")
    )
    group_stats = members.groupBy("group_id").agg(
        *named(group_size="count(*)", group_matches="sum(sides)")
    )
    return lookup_join(members, group_stats, ["group_id"]).drop("sides")
