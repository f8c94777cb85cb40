-- uses: _genders
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name,
           count(*) FILTER (converted = 1) AS penalty_shootout_goals,
           count(penalty_kick_id) AS num_penalty_kicks
    FROM penalty_kicks
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
