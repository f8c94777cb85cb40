-- uses: _matches
SELECT era, stage_name, country_name, count(*) AS total_matches,
       count(*) FILTER (home_goals > away_goals) AS home_wins,
       count(*) FILTER (home_goals < away_goals) AS away_wins,
       count(*) FILTER (home_goals = away_goals) AS draws,
       sum(home_goals)::BIGINT AS total_home_goals, sum(away_goals)::BIGINT AS total_away_goals,
       avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals,
       round(1000 * home_wins / total_matches) / 10 AS home_win_rate,
       round(1000 * away_wins / total_matches) / 10 AS away_win_rate,
       round(1000 * draws / total_matches) / 10 AS draw_rate,
       round(1000 * (home_wins - away_wins) / total_matches) / 10 AS home_advantage_index
FROM _matches
GROUP BY era, stage_name, country_name
