-- uses: _genders, _positions
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name, tournament_id,
           sum(coming_on)::BIGINT AS times_subbed_on,
           sum(going_off)::BIGINT AS times_subbed_off
    FROM substitutions
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
LEFT JOIN _positions USING (player_id, tournament_id)
