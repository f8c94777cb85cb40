-- uses: player_career_totals, latest_position
SELECT player_id, family_name, given_name, team_name,
       if(given_name = 'not applicable', '', given_name || ' ') || family_name AS player_name,
       gender, position_name, position_code, num_goals AS career_goals,
       coalesce(COLUMNS(others.* EXCLUDE (player_id, team_name)), 0)::BIGINT AS "\0"
FROM player_goals_total
LEFT JOIN (
    SELECT player_id, team_name, sum(num_bookings) AS career_bookings,
           sum(yellow_cards) AS yellow_cards, sum(red_cards) AS red_cards,
           sum(times_subbed_on) AS career_subs_on, sum(times_subbed_off) AS career_subs_off,
           sum(penalty_shootout_goals) AS penalty_shootout_goals,
           sum(num_penalty_kicks) AS num_penalty_kicks
    FROM player_career_totals
    GROUP BY player_id, team_name
) AS others USING (player_id, team_name)
LEFT JOIN latest_position USING (player_id)
