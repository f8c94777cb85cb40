-- uses: team_matches
SELECT team AS team_name, sides.team_code, count(key_id) AS total_goals,
       count(DISTINCT match_id) AS matches_played,
       count(*) FILTER (minute_regulation <= 15) AS early_goals,
       count(*) FILTER (penalty = 1) AS penalty_goals, count(*) FILTER (own_goal = 1) AS own_goals,
       round(100 * total_goals / matches_played) / 100 AS goals_per_match,
       dense_rank() OVER (ORDER BY goals_per_match DESC)::INT AS rank,
       if(rank = 1, 'Yes', 'No') AS is_most_efficient_team
FROM team_matches AS sides
LEFT JOIN (SELECT DISTINCT * FROM goals) USING (match_id, team_id)
WHERE match_id IN (SELECT match_id FROM _matches SEMI JOIN goals USING (tournament_id))
GROUP BY team, sides.team_code
HAVING matches_played >= 5
