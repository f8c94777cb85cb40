SELECT tournament_id, team_id, count(*) AS total_fouls,
       count(*) FILTER (yellow_card = 1) AS yellow_cards,
       count(*) FILTER (1 IN (red_card, second_yellow_card)) AS red_cards,
       count(*) FILTER (minute_regulation <= 30) AS early_fouls,
       count(*) FILTER (minute_regulation >= 75) AS late_fouls
FROM (SELECT DISTINCT * FROM bookings)
GROUP BY tournament_id, team_id
