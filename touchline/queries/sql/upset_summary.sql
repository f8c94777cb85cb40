-- uses: upset_analysis
SELECT gap_bucket,
       list_position(['0-5%', '5-10%', '10-20%', '20-30%', '30%+'], gap_bucket) AS bucket_order,
       count(*) AS total_matches, count(*) FILTER (is_upset) AS upsets,
       round(1000 * upsets / total_matches) / 10 AS upset_rate_pct
FROM upset_analysis
GROUP BY gap_bucket
