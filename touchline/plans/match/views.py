"""View definitions for dashboards and the outcome model.

Each view is a SQL template that references gold tables as `{placeholders}`, so the same
definition can be registered as a catalog view or run directly against DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from touchline.functions import era
from touchline.plans.match.records import MIN_RANKED_MATCHES


@dataclass(frozen=True)
class View:
    """A view definition: its name, comment and SQL template over gold tables."""

    name: str
    comment: str
    query: str

    @property
    def tables(self) -> list[str]:
        """The sorted names of the gold tables that the view reads."""
        return sorted({name for _, name, _, _ in Formatter().parse(self.query) if name})

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the query with the given DataFrames bound to its table placeholders."""
        return tables[self.tables[0]].sparkSession.sql(self.query, **tables)


# One aggregation combines a match's two form rows, avoiding a second scan and a self-join.
# Upserts leave stale rows when a team name is corrected, so only the most recently written
# pairing is kept. The hash key gives the join its own shuffles, so Spark can split the skewed
# partition of a frequent team pair, and it sorts faster than the names. Plain equality
# conditions let Spark eliminate the join when no head-to-head column is selected.
MATCH_FEATURES = View(
    "match_features",
    "One row per match with both teams' form going into it and the pair's all-time record.",
    """
    WITH pairings AS (
        SELECT match_id, match_date, tournament_name, stage_name,
               if(is_home, team, opponent) AS home_team,
               if(is_home, opponent, team) AS away_team,
               max(if(is_home, form_5_win_rate, NULL)) AS home_form_5_win_rate,
               max(if(is_home, form_10_win_rate, NULL)) AS home_form_10_win_rate,
               max(if(is_home, form_5_avg_goals_scored, NULL)) AS home_form_5_avg_goals,
               max(if(is_home, days_since_last_match, NULL)) AS home_days_rest,
               max(if(is_home, NULL, form_5_win_rate)) AS away_form_5_win_rate,
               max(if(is_home, NULL, form_10_win_rate)) AS away_form_10_win_rate,
               max(if(is_home, NULL, form_5_avg_goals_scored)) AS away_form_5_avg_goals,
               max(if(is_home, NULL, days_since_last_match)) AS away_days_rest,
               max(if(is_home, goals_scored, NULL)) AS home_goals,
               max(if(is_home, NULL, goals_scored)) AS away_goals,
               max(processed_at) AS written_at
        FROM (SELECT /*+ REPARTITION(match_id) */ * FROM {team_form})
        GROUP BY ALL
    ), sides AS (
        SELECT *,
               row_number() OVER (PARTITION BY match_id ORDER BY written_at DESC, home_team) AS age
        FROM pairings
        WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
    )
    SELECT sides.* EXCEPT (home_goals, away_goals, written_at, age),
           pairs.total_meetings,
           pairs.team_1_wins AS h2h_team1_wins,
           pairs.team_2_wins AS h2h_team2_wins,
           CASE sign(home_goals - away_goals) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END
               AS home_result,
           home_goals,
           away_goals
    FROM sides
    LEFT JOIN {head_to_head} AS pairs
        ON xxhash64(pairs.team_1, pairs.team_2)
            = xxhash64(least(home_team, away_team), greatest(home_team, away_team))
        AND pairs.team_1 = least(home_team, away_team)
        AND pairs.team_2 = greatest(home_team, away_team)
    WHERE age = 1
    """,
)

# A global rank() would sort all teams in a single task. Instead, count teams per score and rank
# the scores within bands about 3% wide. Only the band totals (under 1,400) are sorted globally.
# Both rank lookups use an identical subplan, so Spark computes it once.
TEAM_RANKINGS = View(
    "team_rankings",
    f"Teams with at least {MIN_RANKED_MATCHES} matches, ranked by win rate and by goals scored.",
    f"""
    WITH teams AS (
        SELECT team, team_code, total_matches, total_wins, total_draws, total_losses, win_rate,
               total_goals_scored, total_goals_conceded, goal_difference
        FROM {{team_performance}}
        WHERE total_matches >= {MIN_RANKED_MATCHES}
    ), levels AS (
        SELECT measure, score, floor(32 * log1p(score)) AS band, count(*) AS tied
        FROM teams
        LATERAL VIEW stack(2, 'wins', win_rate, 'goals', double(total_goals_scored))
            AS measure, score
        GROUP BY measure, score
    ), bands AS (
        SELECT measure, band,
               sum(sum(tied)) OVER (PARTITION BY measure ORDER BY band DESC) - sum(tied) AS ahead
        FROM levels
        GROUP BY measure, band
    ), places AS (
        SELECT measure, score,
               1 + ahead + sum(tied) OVER (PARTITION BY measure, band ORDER BY score DESC) - tied
                   AS place
        FROM levels JOIN bands USING (measure, band)
    ), ladder AS (
        SELECT score, map_from_entries(collect_list(struct(measure, int(place)))) AS place
        FROM places
        GROUP BY score
    )
    SELECT teams.*, by_wins.place['wins'] AS win_rate_rank, by_goals.place['goals'] AS goals_rank
    FROM teams
    LEFT JOIN ladder AS by_wins ON by_wins.score <=> win_rate
    LEFT JOIN ladder AS by_goals ON by_goals.score <=> total_goals_scored
    """,
)

TOURNAMENT_DASHBOARD = View(
    "tournament_dashboard",
    "Key figures of each tournament beside those of the decade in which it began.",
    f"""
    SELECT editions.*,
           eras.home_win_rate AS era_home_win_rate,
           eras.close_match_rate AS era_close_match_rate
    FROM (
        SELECT tournament_name, total_matches, avg_goals_per_match, total_draws,
               penalty_shootouts, draw_rate, start_date, end_date
        FROM {{tournament_summary}}
    ) AS editions
    LEFT JOIN {{era_trends}} AS eras ON eras.era = {era("start_date")}
    """,
)

VIEWS = (MATCH_FEATURES, TEAM_RANKINGS, TOURNAMENT_DASHBOARD)
