-- uses: _matches
SELECT era, count(*) AS total_matches, count(DISTINCT tournament_name) AS tournaments,
       sum(home_goals + away_goals)::BIGINT AS total_goals,
       round(100 * total_goals / total_matches) / 100 AS avg_goals_per_match,
       max(home_goals + away_goals) AS max_goals_in_match,
       count(*) FILTER (home_goals > away_goals) AS home_wins,
       count(*) FILTER (home_goals < away_goals) AS away_wins,
       count(*) FILTER (home_goals = away_goals) AS draws,
       count(*) FILTER (extra_time = 1) AS extra_time_matches,
       count(*) FILTER (penalty_shootout = 1) AS penalty_shootouts,
       count(*) FILTER (abs(home_goals - away_goals) <= 1) AS close_matches,
       count(*) FILTER (abs(home_goals - away_goals) >= 4) AS blowouts,
       count(DISTINCT home_team) AS distinct_teams,
       round(1000 * home_wins / total_matches) / 10 AS home_win_rate,
       round(1000 * draws / total_matches) / 10 AS draw_rate,
       round(1000 * penalty_shootouts / total_matches) / 10 AS penalty_rate,
       round(1000 * close_matches / total_matches) / 10 AS close_match_rate,
       round(1000 * blowouts / total_matches) / 10 AS blowout_rate
FROM _matches
GROUP BY era
