SELECT *,
       CASE WHEN goals_per_match IS NOT NULL
            THEN rank() OVER (PARTITION BY tournament_id ORDER BY goals_per_match DESC NULLS LAST)
       END::INT AS rank
FROM (
    SELECT *, round(100 * num_goals / nullif(num_matches, 0)) / 100 AS goals_per_match
    FROM (SELECT player_id, tournament_id, count(goal_id) AS num_goals FROM goals GROUP BY ALL)
    LEFT JOIN (
        SELECT player_id, tournament_id, count(match_id) AS num_matches
        FROM player_appearances
        GROUP BY ALL
    ) USING (player_id, tournament_id)
    WHERE player_id IS NOT NULL AND tournament_id IS NOT NULL
)
