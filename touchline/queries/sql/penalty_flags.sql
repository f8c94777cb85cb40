SELECT key_id, match_id, team_id, team_code, team_name, match_date, tournament_name, stage_name,
       converted, year(match_date)::INT AS year,
       (converted = 1 IS TRUE)::INT AS converted_clean,
       converted_clean AS is_penalty_scored, 1 - converted_clean AS is_penalty_missed
FROM penalty_kicks
