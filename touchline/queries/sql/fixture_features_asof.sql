-- uses: team_form
SELECT DISTINCT ON (fixture_id, side)
       fixture_id, side, sides.team, fixture_date, match_id AS feature_match_id,
       match_date AS feature_date, form_5_win_rate, form_10_win_rate, form_5_avg_goals_scored
FROM (
    SELECT fixture_id, fixture_date, unnest(['home', 'away']) AS side,
           trim(unnest([home_team_name, away_team_name]), ' ') AS team
    FROM fixtures
) AS sides
LEFT JOIN team_form ON team_form.team = sides.team AND match_date <= fixture_date
ORDER BY match_date DESC, match_id DESC
