-- uses: _match_versions
SELECT metric, observed,
       CASE WHEN metric = 'total_rows' THEN if(observed > 0, 'PASS', 'FAIL')
            WHEN observed = 0 THEN 'PASS'
            WHEN metric IN ('duplicate_match_ids', 'extreme_goals') THEN 'WARN'
            WHEN metric LIKE 'null%' AND observed < 0.05 * size THEN 'WARN'
            ELSE 'FAIL' END AS status,
       min_date, max_date
FROM (
    SELECT count(*) AS size, min(match_date) AS min_date, max(match_date) AS max_date,
           count(*) AS total_rows, count(*) - count(DISTINCT match_id) AS duplicate_match_ids,
           count(*) FILTER (home_goals < 0) + count(*) FILTER (away_goals < 0) AS negative_goals,
           count(*) FILTER (home_goals > 20) + count(*) FILTER (away_goals > 20) AS extreme_goals,
           count(*) FILTER (match_date > DATE '2024-01-01') AS future_dates,
           count(*) - count(COLUMNS('^(match_(id|date)|(home|away)_(team|goals)|winner)$'))
               AS "null_\0"
    FROM _match_versions
)
UNPIVOT (observed FOR metric IN (COLUMNS(* EXCLUDE (size, min_date, max_date))))
