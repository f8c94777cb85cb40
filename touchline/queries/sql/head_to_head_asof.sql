-- uses: team_matches
SELECT match_id, match_date, team AS home_team, opponent AS away_team,
       count(*) OVER earlier AS prior_meetings,
       count(*) FILTER (winner = team) OVER earlier AS prior_home_team_wins,
       count(*) FILTER (winner = opponent) OVER earlier AS prior_away_team_wins,
       count(*) FILTER (winner = 'Draw') OVER earlier AS prior_draws,
       max(match_date) OVER earlier AS last_meeting
FROM team_matches
WINDOW earlier AS (PARTITION BY team, opponent ORDER BY match_date, match_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY is_home
