-- uses: tournament_summary, era_trends
SELECT tournament_name, t.total_matches, t.avg_goals_per_match, total_draws, t.penalty_shootouts,
       t.draw_rate, start_date, end_date,
       home_win_rate AS era_home_win_rate, close_match_rate AS era_close_match_rate
FROM tournament_summary AS t
LEFT JOIN era_trends ON era = (10 * decade(start_date)) || 's'
