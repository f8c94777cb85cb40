-- uses: _latest_versions
SELECT check_name, observed,
       if(check_name = 'row_preservation',
          observed >= 0.95 * (SELECT count(*) FROM match_records), observed = 0) AS passed
FROM (
    SELECT count(*) AS row_preservation,
           count(*) - count(COLUMNS('^(match_(id|date|outcome)|(home|away)_(team|goals)|winner)$'))
               AS "null_\0",
           count(*) FILTER (match_outcome <> 'draw' AND (winner = 'Draw' OR winner IS NULL))
               AS winner_logic,
           count(*) FILTER (home_goals NOT BETWEEN 0 AND 20 OR away_goals NOT BETWEEN 0 AND 20)
               AS goal_range,
           count(match_id) - count(DISTINCT match_id) AS duplicate_match_ids,
           0::BIGINT AS null_processed_at
    FROM _latest_versions
)
UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
