-- uses: _genders, _positions
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name, tournament_id,
           count(*) FILTER (converted = 1) AS penalty_shootout_goals,
           count(penalty_kick_id) AS num_penalty_kicks
    FROM penalty_kicks
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
LEFT JOIN _positions USING (player_id, tournament_id)
