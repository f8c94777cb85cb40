-- uses: _matches
SELECT *,
       ['L', 'D', 'W'][2 + sign(goals_scored - goals_conceded)] AS result,
       [0, 1, 3][2 + sign(goals_scored - goals_conceded)] AS points
FROM (
    SELECT match_id, match_date, tournament_name, stage_name, winner, home_team AS team,
           home_team_id AS team_id, home_team_code AS team_code, away_team AS opponent,
           true AS is_home, home_goals AS goals_scored, away_goals AS goals_conceded
    FROM _matches
    UNION ALL
    SELECT match_id, match_date, tournament_name, stage_name, winner, away_team, away_team_id,
           away_team_code, home_team, false, away_goals, home_goals
    FROM _matches
)
