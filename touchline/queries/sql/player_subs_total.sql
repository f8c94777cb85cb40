-- uses: _genders
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name,
           sum(coming_on)::BIGINT AS times_subbed_on,
           sum(going_off)::BIGINT AS times_subbed_off
    FROM substitutions
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
