-- uses: team_matches
WITH rated AS (
    SELECT *, round(1000 * sum((result = 'W')::INT) OVER earlier / count(*) OVER earlier) AS tenths
    FROM team_matches
    WINDOW earlier AS (PARTITION BY team ORDER BY match_date, match_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT match_id, home.tenths / 10 AS home_prior_win_rate, away.tenths / 10 AS away_prior_win_rate,
       CASE WHEN home.tenths >= away.tenths THEN home.team
            WHEN home.tenths < away.tenths THEN away.team END AS favorite,
       abs(home.tenths - away.tenths) / 10 AS win_rate_gap,
       CASE WHEN win_rate_gap > 30 THEN '30%+' WHEN win_rate_gap > 20 THEN '20-30%'
            WHEN win_rate_gap > 10 THEN '10-20%' WHEN win_rate_gap > 5 THEN '5-10%'
            WHEN win_rate_gap >= 0 THEN '0-5%' END AS gap_bucket,
       CASE WHEN favorite IS NOT NULL
            THEN home.winner NOT IN (favorite, 'Draw') AND win_rate_gap > 0 END AS is_upset
FROM rated AS home
JOIN rated AS away USING (match_id)
WHERE home.is_home AND NOT away.is_home
