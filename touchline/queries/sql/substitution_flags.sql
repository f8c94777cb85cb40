SELECT key_id, match_id, team_id, team_code, team_name, match_date, minute_regulation,
       year(match_date)::INT AS year,
       (minute_regulation <= 30 IS TRUE)::INT AS is_early_sub,
       (minute_regulation >= 75 IS TRUE)::INT AS is_late_sub,
       (coming_on = 1 IS TRUE)::INT AS is_player_in,
       (going_off = 1 IS TRUE)::INT AS is_player_out
FROM substitutions
