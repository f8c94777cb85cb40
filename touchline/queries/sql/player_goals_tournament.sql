-- uses: _genders, _positions
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name, tournament_id,
           count(goal_id) AS num_goals
    FROM goals
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
LEFT JOIN _positions USING (player_id, tournament_id)
