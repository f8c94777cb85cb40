-- uses: team_form, head_to_head
SELECT m.match_id, m.match_date, m.tournament_name, m.stage_name, home_team, away_team,
       home.form_5_win_rate AS home_form_5_win_rate,
       home.form_10_win_rate AS home_form_10_win_rate,
       home.form_5_avg_goals_scored AS home_form_5_avg_goals,
       home.days_since_last_match AS home_days_rest,
       away.form_5_win_rate AS away_form_5_win_rate,
       away.form_10_win_rate AS away_form_10_win_rate,
       away.form_5_avg_goals_scored AS away_form_5_avg_goals,
       away.days_since_last_match AS away_days_rest,
       total_meetings, team_1_wins AS h2h_team1_wins, team_2_wins AS h2h_team2_wins,
       home.result AS home_result, home_goals, away_goals
FROM _matches AS m
JOIN team_form AS home ON (home.match_id, home.team) = (m.match_id, home_team)
JOIN team_form AS away ON (away.match_id, away.team) = (m.match_id, away_team)
JOIN head_to_head ON [team_1, team_2] = list_sort([home_team, away_team])
