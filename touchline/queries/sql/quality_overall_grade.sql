-- uses: bronze_quality_profile, silver_quality_profile
SELECT * EXCLUDE (found),
       CASE WHEN total_rows = 0 THEN 'FAIL' WHEN found IS NULL THEN 'PASS'
            WHEN layer = 'bronze' THEN 'WARN' ELSE 'FAIL' END AS overall_grade,
       if(total_rows = 0, 'total_rows', coalesce(found, '')) AS reasons
FROM (
    SELECT layer, max(observed) FILTER (metric = 'total_rows') AS total_rows,
           count_if(status = 'PASS')::INT AS passed_checks,
           count_if(status = 'WARN')::INT AS warned_checks,
           count_if(status = 'FAIL')::INT AS failed_checks,
           string_agg(metric, ',' ORDER BY metric) FILTER (
               observed > 0
               AND metric IN ('corrupt_records', 'duplicate_key_ids', 'negative_goals', 'future_dates')
           ) AS found
    FROM (
        SELECT 'bronze' AS layer, * FROM bronze_quality_profile
        UNION ALL
        SELECT 'silver', * FROM silver_quality_profile
    )
    GROUP BY layer
)
