SELECT environment, check_date, latest_ingested_at,
       round((epoch_us(check_date::TIMESTAMP) - epoch_us(latest_ingested_at)) / 360e6) / 10
           AS staleness_hours,
       coalesce(epoch_us((check_date - 7)::TIMESTAMP) > epoch_us(latest_ingested_at), false)
           AS is_stale,
       CASE WHEN latest_ingested_at IS NULL THEN 'warn' WHEN NOT is_stale THEN 'proceed'
            WHEN environment = 'prod' THEN 'fail' ELSE 'warn' END AS action
FROM (
    SELECT *, unnest([DATE '2024-01-02', DATE '2024-02-01']) AS check_date
    FROM (
        SELECT max(ingested_at) AS latest_ingested_at,
               unnest(['dev', 'staging', 'prod']) AS environment
        FROM match_records
    )
)
