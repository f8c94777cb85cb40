SELECT key_id, match_id, team_id, team_code, team_name, match_date, minute_regulation, own_goal,
       penalty, stage_name, year(match_date)::INT AS year,
       (minute_regulation <= 15 IS TRUE)::INT AS is_early_goal
FROM goals
