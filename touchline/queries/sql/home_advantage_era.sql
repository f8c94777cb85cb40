-- uses: _matches
SELECT era, count(*) AS match_count,
       round(1000 * count(*) FILTER (home_goals > away_goals) / count(*)) / 10 AS home_win_pct,
       round(1000 * count(*) FILTER (home_goals < away_goals) / count(*)) / 10 AS away_win_pct
FROM _matches
GROUP BY era
