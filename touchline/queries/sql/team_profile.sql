SELECT team_id, team_name, team_code, region_name, confederation_name,
       (SELECT count(*) FROM goals WHERE team_id = t.team_id) AS total_goals,
       (SELECT count(*) FROM goals WHERE team_id = t.team_id AND minute_regulation <= 15)
           AS early_goals,
       (SELECT count(*) FROM substitutions WHERE team_id = t.team_id AND coming_on = 1)
           AS players_in,
       (SELECT count(*) FROM bookings WHERE team_id = t.team_id AND yellow_card = 1)
           AS yellow_cards,
       (SELECT count(*) FROM bookings
        WHERE team_id = t.team_id AND 1 IN (red_card, second_yellow_card)) AS red_cards,
       (SELECT count(*) FROM penalty_kicks WHERE team_id = t.team_id) AS total_penalties,
       (SELECT round(100 * count(*) FILTER (converted = 1) / nullif(count(*), 0)) / 100
        FROM penalty_kicks WHERE team_id = t.team_id) AS penalty_conversion_rate
FROM (SELECT DISTINCT ON (team_id) * FROM teams ORDER BY key_id DESC) AS t
