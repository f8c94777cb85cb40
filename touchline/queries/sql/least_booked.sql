SELECT *, rank() OVER (ORDER BY num_bookings, num_matches DESC)::INT AS rank
FROM (
    SELECT player_id,
           (SELECT count(booking_id) FROM bookings WHERE player_id = fielded.player_id)
               AS num_bookings,
           count(match_id) AS num_matches
    FROM player_appearances AS fielded
    WHERE player_id IS NOT NULL
    GROUP BY player_id
)
QUALIFY rank <= 10
