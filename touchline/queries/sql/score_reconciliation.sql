-- uses: _matches
SELECT m.match_id, m.tournament_id, home_goals, away_goals,
       count(DISTINCT goals.key_id) FILTER (goals.home_team = 1) AS home_goal_events,
       count(DISTINCT goals.key_id) FILTER (goals.away_team = 1) AS away_goal_events
FROM _matches AS m
LEFT JOIN goals USING (match_id)
WHERE m.tournament_id IN (SELECT tournament_id FROM goals)
GROUP BY ALL
HAVING home_goal_events <> home_goals OR away_goal_events <> away_goals
