-- uses: _matches
SELECT tournament_name, count(*) AS total_matches,
       sum(home_goals + away_goals)::BIGINT AS total_goals,
       round(100 * total_goals / total_matches) / 100 AS avg_goals_per_match,
       max(home_goals + away_goals) AS max_goals_in_match,
       count(*) FILTER (home_goals = away_goals) AS total_draws,
       count(*) FILTER (penalty_shootout = 1) AS penalty_shootouts,
       count(*) FILTER (extra_time = 1) AS extra_time_matches,
       min(match_date) AS start_date, max(match_date) AS end_date,
       round(1000 * total_draws / total_matches) / 10 AS draw_rate
FROM _matches
GROUP BY tournament_name
