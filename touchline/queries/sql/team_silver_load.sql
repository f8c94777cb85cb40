-- uses: goal_flags, booking_flags, substitution_flags, penalty_flags
SELECT dataset, year, flag, count(*) AS row_count, sum(value)::BIGINT AS flagged
FROM (
    SELECT 'goal_flags' AS dataset, year, COLUMNS('^is_') FROM goal_flags
    UNION ALL BY NAME
    SELECT 'booking_flags' AS dataset, year, COLUMNS('^is_') FROM booking_flags
    UNION ALL BY NAME
    SELECT 'substitution_flags' AS dataset, year, COLUMNS('^is_') FROM substitution_flags
    UNION ALL BY NAME
    SELECT 'penalty_flags' AS dataset, year, COLUMNS('^is_') FROM penalty_flags
)
UNPIVOT (value FOR flag IN (COLUMNS('^is_')))
GROUP BY dataset, year, flag
