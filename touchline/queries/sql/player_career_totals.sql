-- uses: player_goals_total, player_bookings_total, player_subs_total, player_pens_total
SELECT player_id, family_name, given_name, team_name, gender,
       coalesce(sum(COLUMNS('^(num_|times_|penalty_).*|.*_cards$')), 0)::BIGINT AS "\0"
FROM (
    FROM player_goals_total
    UNION ALL BY NAME FROM player_bookings_total
    UNION ALL BY NAME FROM player_subs_total
    UNION ALL BY NAME FROM player_pens_total
)
GROUP BY ALL
