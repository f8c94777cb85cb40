-- A team's earlier results as one string, from whose end the runs are trimmed off.
-- uses: team_matches
SELECT team, match_id, nullif(right(past, 1), '') AS streak_result,
       length(past) - length(rtrim(past, right(past, 1))) AS streak_length,
       length(past) - length(rtrim(past, 'WD')) AS unbeaten_length
FROM (
    SELECT team, match_id,
           coalesce(string_agg(result, '') OVER (
               PARTITION BY team ORDER BY match_date, match_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS past
    FROM team_matches
)
