-- uses: _genders
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name,
           count(goal_id) AS num_goals
    FROM goals
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
