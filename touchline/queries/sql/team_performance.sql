-- uses: team_matches
SELECT team, team_code, count(*) AS total_matches,
       count(*) FILTER (result = 'W') AS total_wins,
       count(*) FILTER (result = 'D') AS total_draws,
       count(*) FILTER (result = 'L') AS total_losses,
       round(1000 * total_wins / total_matches) / 10 AS win_rate,
       sum(goals_scored)::BIGINT AS total_goals_scored,
       sum(goals_conceded)::BIGINT AS total_goals_conceded,
       sum(goals_scored - goals_conceded)::BIGINT AS goal_difference,
       count(*) FILTER (is_home) AS home_matches,
       count(*) FILTER (is_home AND result = 'W') AS home_wins,
       count(*) FILTER (NOT is_home) AS away_matches,
       count(*) FILTER (NOT is_home AND result = 'W') AS away_wins
FROM team_matches
GROUP BY team, team_code
