-- Every loaded version of a match, trimmed and with its result.
SELECT *,
       CASE WHEN penalty_shootout = 1 AND home_shootout > away_shootout THEN home_team
            WHEN penalty_shootout = 1 AND home_shootout < away_shootout THEN away_team
            ELSE CASE sign(home_goals - away_goals)
                WHEN 1 THEN home_team WHEN -1 THEN away_team ELSE 'Draw' END
       END AS winner,
       CASE sign(home_goals - away_goals)
           WHEN 1 THEN 'home_win' WHEN -1 THEN 'away_win' ELSE 'draw' END AS match_outcome,
       (year(match_date) // 10 * 10) || 's' AS era
FROM (
    SELECT key_id, match_date, extra_time, penalty_shootout, ingested_at,
           trim(COLUMNS(['match_id', 'tournament_id', 'tournament_name', 'stage_name',
                         'stadium_name', 'city_name', 'country_name', 'batch_id', 'home_team_id',
                         'away_team_id', 'home_team_code', 'away_team_code']), ' ') AS "\0",
           trim(home_team_name, ' ') AS home_team, trim(away_team_name, ' ') AS away_team,
           home_team_score AS home_goals, away_team_score AS away_goals,
           home_team_score_penalties AS home_shootout, away_team_score_penalties AS away_shootout
    FROM match_records
)
