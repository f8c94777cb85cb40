-- uses: _genders
SELECT *
FROM (
    SELECT player_id, family_name, given_name, team_name,
           count(booking_id) AS num_bookings,
           count(*) FILTER (yellow_card = 1) AS yellow_cards,
           count(*) FILTER (red_card = 1) AS red_cards
    FROM bookings
    GROUP BY ALL
)
LEFT JOIN _genders USING (player_id)
