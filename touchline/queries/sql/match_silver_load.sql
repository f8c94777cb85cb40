-- uses: _matches
SELECT match_id, tournament_name, match_date, stage_name, stadium_name, city_name, country_name,
       home_team, home_team_code, away_team, away_team_code, home_goals, away_goals, extra_time,
       penalty_shootout, coalesce(home_shootout, 0) AS home_penalties,
       coalesce(away_shootout, 0) AS away_penalties, ingested_at, batch_id, winner, match_outcome,
       abs(home_goals - away_goals) AS goal_difference,
       coalesce(penalty_shootout = 1, false) AS decided_by_penalties,
       home_goals + away_goals AS total_goals
FROM _matches
