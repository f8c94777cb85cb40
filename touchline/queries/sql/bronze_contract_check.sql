SELECT check_name, observed,
       coalesce(CASE check_name WHEN 'min_rows' THEN observed >= 900
                                WHEN 'earliest_year' THEN observed >= 1930
                                ELSE observed = 0 END, false) AS passed
FROM (
    SELECT count(*) AS min_rows, year(min(match_date)) AS earliest_year,
           count(*) - count(match_id) AS null_match_id,
           count(*) FILTER (ingested_at IS NULL OR batch_id IS NULL) AS null_metadata,
           (SELECT 10 - count(*) FROM (DESCRIBE match_records)
            WHERE column_name IN ('match_id', 'match_date', 'home_team_name', 'away_team_name',
                                  'home_team_score', 'away_team_score', 'tournament_name',
                                  'stage_name', 'ingested_at', 'batch_id')) AS missing_columns
    FROM match_records
)
UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
