SELECT *,
       CASE WHEN matches_played > 0
            THEN dense_rank() OVER (ORDER BY aggression_score DESC NULLS LAST)::INT
       END AS aggression_rank,
       CASE WHEN matches_played > 0
            THEN dense_rank() OVER (ORDER BY aggression_score NULLS LAST)::INT
       END AS discipline_rank,
       if(aggression_rank = 1, 'Yes', 'No') AS is_most_aggressive_team,
       if(discipline_rank = 1, 'Yes', 'No') AS is_most_disciplined_team
FROM (
    SELECT team_name, team_code,
           count(*) FILTER (yellow_card = 1) AS yellow_cards,
           count(*) FILTER (1 IN (red_card, second_yellow_card)) AS red_cards,
           count(*) AS total_fouls, count(DISTINCT match_id) AS matches_played,
           count(*) FILTER (minute_regulation <= 30) AS early_fouls,
           count(*) FILTER (minute_regulation >= 75) AS late_fouls,
           yellow_cards + red_cards AS total_cards,
           round(100 * total_cards / nullif(matches_played, 0)) / 100 AS cards_per_match,
           round(100 * yellow_cards + 300 * red_cards + 150 * early_fouls + 200 * cards_per_match)
               / 100 AS aggression_score,
           CASE WHEN aggression_score >= 15 THEN 'Highly Aggressive'
                WHEN aggression_score >= 8 THEN 'Moderate'
                ELSE 'Disciplined Team' END AS discipline_type
    FROM bookings
    GROUP BY team_name, team_code
)
