-- uses: _matches
SELECT *, round(100 * num_goals / nullif(num_matches, 0)) / 100 AS goals_per_match,
       round(100 * num_bookings / nullif(num_matches, 0)) / 100 AS bookings_per_match
FROM (
    SELECT id AS tournament_id,
           (SELECT count(*) FROM _matches WHERE tournament_id = id) AS num_matches,
           (SELECT count(goal_id) FROM goals WHERE tournament_id = id) AS num_goals,
           (SELECT count(DISTINCT player_id) FROM goals WHERE tournament_id = id) AS num_scorers,
           (SELECT count(booking_id) FROM bookings WHERE tournament_id = id) AS num_bookings,
           (SELECT count(*) FROM substitutions WHERE tournament_id = id AND coming_on = 1)
               AS num_substitutions
    FROM (
        SELECT tournament_id AS id FROM _matches
        UNION SELECT tournament_id FROM goals
        UNION SELECT tournament_id FROM bookings
        UNION SELECT tournament_id FROM substitutions
    )
    WHERE id IS NOT NULL
)
