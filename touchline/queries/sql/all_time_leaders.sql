-- uses: player_career_totals
SELECT category, player_id, family_name, given_name, team_name, total,
       rank() OVER (PARTITION BY category ORDER BY total DESC)::INT AS rank
FROM player_career_totals
UNPIVOT (total FOR category IN (
    num_goals AS goals, num_bookings AS bookings, times_subbed_on AS subbed_on,
    times_subbed_off AS subbed_off, penalty_shootout_goals AS shootout_goals))
QUALIFY rank <= 10 AND total > 0
