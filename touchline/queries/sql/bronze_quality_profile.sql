-- uses: _parsed_lines
SELECT metric, observed,
       CASE WHEN metric = 'total_rows' THEN if(observed > 0, 'PASS', 'FAIL')
            WHEN observed = 0 THEN 'PASS'
            WHEN metric = 'corrupt_records' THEN 'WARN'
            WHEN metric LIKE 'null%' AND observed < 0.05 * size THEN 'WARN'
            ELSE 'FAIL' END AS status,
       min_date, max_date
FROM (
    SELECT count(*) AS size, min(fields[12]::DATE) AS min_date, max(fields[12]::DATE) AS max_date,
           size AS total_rows, count(*) FILTER (malformed) AS corrupt_records,
           size - count(DISTINCT fields[1]) AS duplicate_key_ids,
           size - count(fields[1]) AS null_key_id, size - count(fields[4]) AS null_match_id,
           size - count(fields[12]) AS null_match_date,
           size - count(fields[19]) AS null_home_team_name,
           size - count(fields[22]) AS null_away_team_name, size - count(fields[34]) AS null_result
    FROM _parsed_lines
)
UNPIVOT (observed FOR metric IN (COLUMNS(* EXCLUDE (size, min_date, max_date))))
