-- uses: team_performance
SELECT * EXCLUDE (home_matches, home_wins, away_matches, away_wins),
       rank() OVER (ORDER BY win_rate DESC)::INT AS win_rate_rank,
       rank() OVER (ORDER BY total_goals_scored DESC)::INT AS goals_rank
FROM team_performance
WHERE total_matches >= 5
